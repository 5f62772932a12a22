"""Operations that prepare text, chats and embeddings as language-model training data."""
