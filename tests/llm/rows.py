"""Small document tables and brute-force results for the text operators. All texts are made up for the tests."""

import random
import re

SYLLABLES = {"aa": ["ka", "lo", "mi", "ra", "tu"], "bb": ["sch", "en", "ung", "ver", "keit"]}
SCHEMA = "doc_id long, text string, lang string, source string, row string, `key` int"


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents() -> list[tuple]:
    """Prose in two languages with exact and near copies, shared passages and odd rows; two columns have names that code might use itself."""
    rng = random.Random(5)
    passage = "\n".join(prose(rng, "aa", 20) for _ in range(4))
    texts = []
    for i in range(40):
        lang = "aa" if i % 2 else "bb"
        text = "\n".join(prose(rng, lang, rng.randint(5, 30)) for _ in range(6))
        texts.append((text + "\n" + passage if i % 8 == 0 else text, lang))
    for i in range(10):
        words = texts[i][0].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts += [(" ".join(words), texts[i][1]), (texts[i][0].upper(), texts[i][1])]
    odd = [None, "", " \n\t ", "ka", "ka lo", "KA  LO", "12 34 !!", "é", "\n", prose(rng, "aa", 30_000)]
    texts += [(t, None) for t in odd]
    return [(i * 3, t, lang, None if i % 11 == 0 else f"s{i % 4}", "x", i) for i, (t, lang) in enumerate(texts)]


def low(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", low(text))
