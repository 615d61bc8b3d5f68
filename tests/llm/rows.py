"""Made-up documents for the tests: plain ones and odd ones."""

import random

SYLLABLES = ["ka", "lo", "mi", "ter", "san", "dul", "pre", "vox", "in", "or", "beth", "qua"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def documents(seed: int = 3) -> list[tuple]:
    """``doc_id, text, lang, source, n_chars`` with copies, near copies, shared
    passages, nulls, empty and long texts, repeated rows and repeated ids."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(30)]
    shared = prose(rng, 40)
    texts += [texts[3], texts[3], texts[4] + " ending", prose(rng, 20) + shared + prose(rng, 9), shared, "é" + shared]
    texts += ["", None, "a", "ß" * 80, "x" * 300, "x" * 120, " \t\n", prose(rng, 30_000), "\U0001f600 " * 60]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (5, texts[6], "en", None, 1), (None, texts[7], None, "src", None), (None, None, None, None, None)]
    rng.shuffle(rows)
    return rows


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
