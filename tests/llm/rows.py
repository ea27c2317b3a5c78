"""Small made-up documents for the tests, odd ones included."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, chunk string, round string, answers int"


def rows(seed: int = 1, n: int = 120) -> list[tuple[int | None, str | None]]:
    """Random sentences of few words, so that passages and lines repeat; copies, edits, nulls, odd spaces."""
    rng = random.Random(seed)
    vocabulary = ["sun", "Moon", "été", "rain,", "wind", "42", "x", "STAR.", "hügel", "of", "the", "a", "sea", "日本", "b-c"]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    made: list[tuple[int | None, str | None]] = []
    for i in range(n):
        lines = []
        for _ in range(rng.randint(1, 4)):
            words = [rng.choice(vocabulary) + str(rng.randint(0, 9)) for _ in range(rng.randint(1, 30))]
            if rng.random() < 0.4:
                a = rng.randint(0, 20)
                words += passage[a : a + rng.randint(5, 20)]
            lines.append(" ".join(words))
        if made and rng.random() < 0.5:
            old = (rng.choice(made)[1] or "").split("\n")[0].split(" ")
            edit = rng.randint(0, 3)
            at = rng.randrange(len(old))
            if edit == 1:
                old[at] = "changed"
            elif edit == 2:
                old.insert(at, "added")
            elif edit == 3 and len(old) > 1:
                old.pop(at)
            lines.insert(rng.randint(0, len(lines)), " ".join(old))
        made.append((i * 3 % n, "\n".join(lines)))
    made += [(None, made[3][1]), (None, made[3][1]), (5000, None), (5001, ""), (5002, " \t\v\n\n"), (5003, "one"), made[7], (made[8][0], made[9][1]), (-4, made[10][1]), (5004, "  wide space \x00 zero\r\nend\f" * 9), (5005, "word " * 6000)]
    return made


def frame(spark: SparkSession, made: list) -> DataFrame:
    """The rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "z", "z", 1) for i, t in made], SCHEMA)


def key(row: tuple) -> tuple:
    return tuple((x is None, x if x is not None else 0) for x in row)
