"""Random made-up texts with copies, shared passages and odd cases."""

import random


def corpus(seed: int = 1, n: int = 40) -> list[str | None]:
    rng = random.Random(seed)
    words = ["ab", "été", "the", "of", "x1", "Größe", "日本", "don't", "42", "###", "long" * 9]
    text = lambda k: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(k))
    shared = [text(70) for _ in range(3)]
    out: list[str | None] = [None, "", " \n ", "one", "a" * 700, "na " * 150, text(4000)]
    for _ in range(n):
        out.append(text(rng.randrange(80)) + rng.choice(shared)[rng.randrange(60):] + text(rng.randrange(60)))
    return out + out[8:12] + [out[9]] * 6
