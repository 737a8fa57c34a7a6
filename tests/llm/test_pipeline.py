"""Which documents each stage of the corpus preparation keeps. All texts and credentials are made up for the test."""

from __future__ import annotations

import hashlib
import random
from tierbook.llm import jaccard

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed: int, length: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghi", k=rng.randint(3, 7))) for _ in range(length))


def documents_with_faults() -> tuple[list[str | None], dict[str, set[int]], str]:
    """Texts, the ids that each stage drops, and the benchmark item."""
    texts: list[str | None] = [invented(i, 120) for i in range(60)]
    item = invented(999, 20)
    dropped: dict[str, set[int]] = {"quality rules": set(), "near copies": set(), "benchmark decontamination": set()}

    def add(stage: str, text: str | None) -> None:
        dropped[stage].add(len(texts))
        texts.append(text)

    add("quality rules", None)
    add("quality rules", "too short")
    add("quality rules", "the same three words " * 40)
    add("quality rules", "*** ".join(texts[7].split()[:80]))
    add("near copies", texts[3])
    add("near copies", texts[3])
    add("near copies", texts[4].replace(texts[4].split()[60], "changed"))
    add("benchmark decontamination", f"{invented(1000, 60)} {item} {invented(1001, 60)}")
    words = item.split()
    words[5], words[11] = "other", "words"
    add("benchmark decontamination", f"{invented(1002, 70)} {' '.join(words)} {invented(1003, 30)}")
    texts.append(f"{invented(1004, 60)} password: hunter2hunter2 {invented(1005, 60)}")
    return texts, dropped, item


def test_one_document_of_each_group_stays(spark):
    text, other = invented(1, 50), invented(2, 50)
    rows = [(5, text), (5, text), (3, text), (8, other), (9, text + " more"), (None, text), (10, None), (11, "")]
    kept = jaccard.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((row.doc_id or 0) for row in kept.collect()) == [0, 3, 8, 10, 11]
