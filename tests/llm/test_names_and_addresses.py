"""Names of persons and street addresses in sentences with known places. All of them are made up for the test."""

from __future__ import annotations

import random

import pytest

from pingwatch.llm import personal_data

PERSONS = [
    "Alice Thornbury", "Dr. Okonkwo", "Mary Jones", "Jürgen Altmeier", "María López Quintana", "Mr. Bartholomew Finch", "Frau Seidlitz",
    "Jean Petitbois", "John Q. Ashdown", "Ana de la Fuente", "Mrs. Adeyemi", "Peter Smith", "Señora Villanueva", "Emma Clarkson",
]
ADDRESSES = [
    "12 Willow Lane", "221B Baker Street", "7 Old Mill Road, Springfield, IL 62704", "Lindenstraße 45, 10969 Berlin", "Gartenweg 3",
    "18 rue de la Forge", "4, avenue Victor Hugo", "Calle de Toledo 27", "Avenida Colón, 115", "980 North Harbour Drive",
]
PERSON_FRAMES = ["The parcel was signed by {}.", "Please contact {} before noon.", "We met {} again in spring.", "Name: {}\nAge: 40", "{} wrote this letter."]
ADDRESS_FRAMES = ["She lives at {}.", "Ship to: {}", "The shop moved to {} last year.", "Address: {}\n", "They met near {}."]
#: Capitals and numbers that are neither.
OTHERS = [
    "Page 12 shows the Street Plan of 1998.", "The Apache License has 9 parts.", "In May 2021 Rain fell on 14 days.", "Les Rech. By To. Enie In.",
    "He bought 30 Red Apples and 4 Pears.", "St Mary College opened in 1901.", "They run 5 Trains a Day.", "Version 2 Of The Plan.", "",
]


def bare(person: str) -> str:
    """The name without the title, which is no part of the span."""
    first, _, rest = person.partition(" ")
    return rest if first in ("Dr.", "Mr.", "Mrs.", "Frau", "Señora") else person


@pytest.fixture(scope="module")
def found(spark):
    draw = random.Random(5)
    truth, rows = {}, []
    for i in range(400):
        kind = ("name", "address", None)[i % 3]
        item = draw.choice(PERSONS if kind == "name" else ADDRESSES)
        text = draw.choice(PERSON_FRAMES if kind == "name" else ADDRESS_FRAMES).format(item) if kind else draw.choice(OTHERS)
        truth[i] = (kind, bare(item) if kind == "name" else item, text)
        rows.append((i, text))
    table = spark.createDataFrame(rows, "id long, text string")
    return truth, {r.id: r for r in personal_data.find_personal_data(table).collect()}


@pytest.mark.parametrize("kind", ["name", "address"])
def test_recall_and_precision(found, kind):
    truth, rows = found
    places = {(i, text[s.start : s.end]) for i, (_, _, text) in truth.items() for s in rows[i][kind]}
    wanted = {(i, item) for i, (of, item, _) in truth.items() if of == kind}
    missed, wrong = {x for _, x in wanted - places}, {x for _, x in places - wanted}
    assert len(wanted & places) >= 0.95 * len(wanted), missed
    assert len(wanted & places) >= 0.95 * len(places), wrong


def test_names_inside_addresses_and_odd_texts(spark):
    rows = [(1, "Send it to 12 Mary Jones Street."), (2, None), (3, "Mary " * 4000), (4, "1 " * 4000 + "A" * 4000), (5, "Address: 3 Elm Road"), (5, "Address: 3 Elm Road")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "id long, text string")).collect()
    assert len(found) == len(rows)
    spans = {r.id: (len(r.name), len(r.address)) for r in found}
    assert spans == {1: (0, 1), 2: (0, 0), 3: (0, 0), 4: (0, 0), 5: (0, 1)}
