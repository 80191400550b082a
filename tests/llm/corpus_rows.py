"""Small invented documents for the tests."""

import random

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ough", "and", "tion", "sh", "ly", "ea"],
    "de": ["sch", "ung", "ein", "keit", "ich", "ver", "über", "zu", "lich", "pf"],
    "fr": ["eau", "que", "oi", "ment", "é", "aux", "ç", "elle", "ille", "ou"],
    "es": ["ción", "mente", "ado", "illo", "ña", "ez", "ar", "os", "que", "rr"],
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(lang: str, words: int, seed: int) -> str:
    rnd = random.Random(f"{lang}{seed}")
    out = ["".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(out))


def documents(n: int = 200) -> list[tuple]:
    langs = list(SYLLABLES)
    rows = []
    for i in range(n):
        lang = langs[i % 4]
        text = prose(lang, 30 + i % 50, i)
        rows.append((i, text, lang, f"src{i % 3}", len(text)))
    return rows


#: Null text, empty text, no letters, a very long text, null language and source.
ODD = [
    (9001, None, None, None, None), (9002, "", "en", "src0", 0), (9003, "12 34 !?", None, "src1", 8),
    (9004, prose("en", 60_000, 1), "en", None, None), (9005, " \n\t ", "fr", "", 4),
]
