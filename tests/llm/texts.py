"""Synthetic text generators for tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "north": ("sk", "ja", "ør", "ne", "bjø", "ket", "vik", "rn"),
    "south": ("la", "mi", "zzo", "tta", "gno", "ci", "pe", "ù"),
    "east": ("ка", "ст", "ов", "ни", "жи", "пр", "ье", "ду"),
}


def generate_words(
    rng: random.Random, num_words: int, language: str = "north"
) -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(generate_words(rng, num_words, language))


def apply_random_edits(rng: random.Random, items, num_edits: int, replacements) -> list:
    """Return a copy of ``items`` with ``num_edits`` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(num_edits):
        index = rng.randrange(len(items))
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[index : index + num_removed] = rng.choices(replacements, k=num_added)
    return items
