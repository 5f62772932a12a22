"""Word lists that tell names and street addresses from other text, for English, German, French and Spanish."""

from __future__ import annotations

#: Common given names.
GIVEN_NAMES = (
    "James", "John", "Robert", "Michael", "William", "David", "Richard", "Joseph", "Thomas", "Charles", "Daniel", "Matthew",
    "Anthony", "Mark", "Steven", "Andrew", "Paul", "Joshua", "Kevin", "Brian", "George", "Edward", "Peter", "Henry", "Jack",
    "Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Barbara", "Susan", "Jessica", "Sarah", "Karen", "Lisa", "Nancy",
    "Margaret", "Sandra", "Ashley", "Emily", "Laura", "Anna", "Emma", "Olivia", "Alice", "Helen", "Rachel", "Julia", "Kate",
    "Hans", "Jürgen", "Klaus", "Wolfgang", "Stefan", "Andreas", "Matthias", "Uwe", "Dieter", "Lukas", "Felix", "Jonas",
    "Ursula", "Monika", "Petra", "Sabine", "Renate", "Heike", "Katharina", "Lena", "Hannah", "Greta", "Anke", "Birgit",
    "Jean", "Pierre", "Michel", "Philippe", "Alain", "Nicolas", "Christophe", "Laurent", "Julien", "Antoine", "Louis", "Luc",
    "Marie", "Nathalie", "Isabelle", "Sylvie", "Catherine", "Françoise", "Camille", "Chloé", "Élodie", "Claire", "Juliette",
    "José", "Antonio", "Juan", "Manuel", "Francisco", "Javier", "Carlos", "Miguel", "Alejandro", "Pablo", "Diego", "Luis",
    "María", "Carmen", "Ana", "Isabel", "Dolores", "Pilar", "Teresa", "Lucía", "Elena", "Sofía", "Marta", "Rosa", "Paula",
)
#: Common family names.
FAMILY_NAMES = (
    "Smith", "Johnson", "Williams", "Brown", "Jones", "Miller", "Davis", "Wilson", "Anderson", "Taylor", "Moore", "Jackson",
    "Martin", "Thompson", "White", "Harris", "Clark", "Lewis", "Robinson", "Walker", "Young", "King", "Wright", "Hill",
    "Müller", "Schmidt", "Schneider", "Fischer", "Weber", "Meyer", "Wagner", "Becker", "Schulz", "Hoffmann", "Koch", "Bauer",
    "Bernard", "Dubois", "Thomas", "Robert", "Richard", "Petit", "Durand", "Leroy", "Moreau", "Simon", "Laurent", "Lefebvre",
    "García", "Rodríguez", "González", "Fernández", "López", "Martínez", "Sánchez", "Pérez", "Gómez", "Díaz", "Ruiz", "Torres",
)
#: Forms of address that stand before a name.
TITLES = (
    "Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Sir", "Madam", "Herr", "Herrn", "Frau", "Monsieur", "Madame", "Mme", "Mlle",
    "Señor", "Señora", "Señorita", "Sr", "Sra", "Don", "Doña",
)
#: Words that end names of places, institutions and things, not of persons.
NOT_PERSONS = (
    "University", "College", "School", "Hospital", "Institute", "Foundation", "Museum", "Library", "Church", "Bridge", "Park",
    "Station", "Airport", "Island", "River", "Lake", "Bay", "Prize", "Award", "Day", "Act", "License", "Company", "Inc", "Ltd",
    "GmbH", "Bank", "Hotel", "Street", "Road", "Avenue", "Square", "Stadium", "County", "Falls", "Universität", "Platz",
)
#: Street types by their place in an address: after the name, joined to it, before it with the number first or last.
STREETS_AFTER = (
    "Street", "Road", "Avenue", "Lane", "Drive", "Boulevard", "Court", "Square", "Terrace", "Crescent", "Close", "Way", "Place",
    "St", "Rd", "Ave", "Ln", "Dr", "Blvd", "Ct",
)
STREETS_JOINED = ("straße", "strasse", "str.", "weg", "platz", "allee", "gasse", "ufer", "damm", "ring")
STREETS_NUMBER_FIRST = ("rue", "avenue", "boulevard", "place", "chemin", "impasse", "quai", "allée", "route", "cours")
STREETS_NUMBER_LAST = ("Calle", "Avenida", "Plaza", "Paseo", "Camino", "Carrera", "Ronda", "Travesía")
