"""Made-up documents for the tests: invented words, copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(seed: int = 5, count: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    shared = [prose(rng, n) for n in (20, 25, 60)]
    base = prose(rng, 120)
    texts = []
    for i in range(count):
        words = prose(rng, rng.randrange(0, 150))
        if i % 3 == 0:  # a shared passage, twice in some documents
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared) * rng.choice([1, 1, 2])
        if i % 7 == 0:  # a near copy of one text
            words = list(base)
            for _ in range(rng.randrange(0, 8)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(99)}"
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words))
    texts += [texts[0], texts[7], "", None, "   \n", "one", "a a a " * 30, "é ü 漢字 " * 12, "x" * 3000,
              " ".join(prose(rng, 5000, 90)), "A B C d", "a b c D"]
    rows = [(i * 3, t, "en", f"s{i % 4}", None if t is None else len(t)) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows
