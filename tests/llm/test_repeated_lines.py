"""Lines that many documents share, on small made-up texts."""

import hashlib
import random

import pytest

from starmart.llm import repeated_lines

SCHEMA = "doc_id long, text string, id string, key string, keys string, row string"


def _rows(spark, pairs):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in pairs], SCHEMA)


def _key(line):
    folded = line.strip(" \t\n\v\f\r")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in folded)


def _expected(pairs, min_chars=40, min_documents=5):
    owners = {}
    for i, text in pairs:
        for line in (text or "").split("\n"):
            if i is not None and len(_key(line)) >= min_chars:
                owners.setdefault(_key(line), set()).add(i)
    out = []
    for i, text in pairs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(owners.get(_key(x), ())) < min_documents
                or max(owners[_key(x)]) == i]
        out.append((i, None if text is None else "\n".join(kept), len(lines) - len(kept)))
    return sorted(out, key=repr)


def _got(frame):
    assert frame.columns == ["doc_id", "text", "id", "key", "keys", "row", "n_dropped"]
    return sorted(((r.doc_id, r.text, r.n_dropped) for r in frame.collect()), key=repr)


@pytest.mark.parametrize("bits", [1 << 10, repeated_lines.FILTER_BITS])
def test_matches_brute_force(spark, bits):
    rng = random.Random(5)
    lines = [f"{'Shared É line' if k % 2 else 'shared line'} {k} " + "x" * rng.randrange(15, 40) for k in range(40)]
    pairs = []
    for i in range(120):
        text = [rng.choice(lines) for _ in range(rng.randrange(6))] + [f"own line of {i} " + "y" * 40]
        text = [f"\t{x.upper()} \r" if rng.random() < 0.3 else x for x in text]
        pairs.append((i, "\n".join(text)))
    got = _got(repeated_lines.drop_repeated_lines(_rows(spark, pairs), filter_bits=bits))
    assert got == _expected(pairs) and sum(r[2] for r in got) > 50


def test_odd_rows(spark):
    line = "a licence line that is long enough to count, é"
    pairs = [(i, f"{line}\n{i}") for i in (1, 2, 2, 3, 4)]
    pairs += [(None, line), (5, None), (6, ""), (7, "\n\n"), (8, "short\n" * 3)]
    assert _got(repeated_lines.drop_repeated_lines(_rows(spark, pairs))) == _expected(pairs)
    pairs += [(9, line), (9, f"{line}\n" * 2000), (0, line)]
    got = _got(repeated_lines.drop_repeated_lines(_rows(spark, pairs)))
    assert got == _expected(pairs) and (0, "", 1) in got and (None, line, 0) in got
    assert repeated_lines.drop_repeated_lines(_rows(spark, pairs).limit(0)).count() == 0


def test_job_reports_lines_and_digest(spark, tmp_path):
    line = "the same footer stands below each of these pages"
    rows = [(i, f"text {i}\n{line}") for i in range(5)] + [(9, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in repeated_lines.run_repeated_lines(spark, str(tmp_path)).collect()}
    assert got[0] == (2, 1, hashlib.sha256(b"text 0").hexdigest())
    assert got[4] == (2, 0, hashlib.sha256(f"text 4\n{line}".encode()).hexdigest())
    assert got[9] == (1, 0, hashlib.sha256(b"").hexdigest())
