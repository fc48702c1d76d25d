"""Spelling groups against plain comparison, on small made-up texts."""

import random
import re
import zlib
from collections import Counter

from airspark.llm.spellings import spelling_groups, word_counts


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(docs, slip):
    count = Counter()
    for k, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{k}:{run}".encode())
            count[run if not slip or h % slip else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in count if _near(w, x)] for w in count}
    form = {w: next((x for x in sorted(near[w], key=lambda x: (-count[x], x))[:1] if count[x] >= 2 * count[w]), None) for w in count}
    out = set()
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, count[w], len(near[w]), count.get(form[w])))
    return out


def test_equals_plain_comparison(spark):
    draw = random.Random(8)
    letters = "aabbcé×z"
    words = ["".join(draw.choice(letters) for _ in range(draw.randrange(3, 9))) for _ in range(60)]
    words += ["Colour", "color", "colours", "coloured", "x" * 70, "x" * 71, "y" * 69 + "z", "ÉCOLE", "école", "straße", "strasse"]
    docs = [(k, draw.choice([" ", "-", "ā", ", "]).join(draw.choice(words[: 1 + draw.randrange(len(words))]) for _ in range(draw.randrange(60)))) for k in range(300)]
    # typing errors made up for the test: chains of ever rarer words
    docs += [(-1, " ".join(["chains"] * 64 + ["chainz"] * 30 + ["chaimz"] * 14 + ["chwimz"] * 6 + ["ghwimz"] * 3)), (900, None), (901, ""), (902, "Ã\u0083 ab")]
    for slip in (0, 7):
        rows = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n int").repartition(3)
        got = [tuple(r) for r in spelling_groups(word_counts(rows, slip=slip)).collect()]
        want = _plain(docs, slip)
        assert set(got) == want and len(got) == len(want)


def test_no_rows(spark):
    assert spelling_groups(word_counts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
