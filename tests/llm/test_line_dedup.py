"""Line deduplication against a plain pass over all documents in order."""

import hashlib
import time

from postflow.llm.line_dedup import drop_repeated_lines, line_report


def plain_dedup(docs, min_chars=10):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    holders = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or min(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_matches_plain_pass(make_docs, sample_texts):
    shared = "This line is in many documents"
    docs = list(enumerate([
        None, "", "\n", f"{shared}\nown line number one", f" {shared.upper()}\t\r\nother", f"{shared}\n{shared}", "short\nshort", "short\n\n\n",
        "ÉCOLE PUBLIQUE\x0b", "école publique", "École publique", "École publique\n", "only here, twice\nonly here, twice", *sample_texts,
    ]))
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_report(make_docs(docs)).collect()}
    assert found == plain_dedup(docs)


def test_odd_rows(make_docs):
    line = "a line long enough to count"
    docs = make_docs([(5, f"{line}\nx"), (5, f"{line}\nx"), (7, f"y\n{line}"), (7, f"{line}\nz"), (None, line), (9, None)]).selectExpr("*", "'a' as n_lines", "'b' as key", "1 as `odd.name`")
    rows = drop_repeated_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.n_lines, r.n_dropped, r.key) for r in rows) == [
        (0, line, 1, 0, "b"), (5, f"{line}\nx", 2, 0, "b"), (5, f"{line}\nx", 2, 0, "b"), (7, "y", 2, 1, "b"), (7, "z", 2, 1, "b"), (9, "", 1, 0, "b"),
    ]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_time_grows_with_lines_not_their_square(make_docs):
    def seconds(n: int) -> float:
        repeated = [f"line that both documents hold {i}" for i in range(n)]
        docs = make_docs(["\n".join(repeated), "\n".join(x for i in range(n) for x in (repeated[i], f"own line of the second {i}"))])
        started = time.monotonic()
        # Only the text is read, as a pipeline does.
        texts = [r.text for r in drop_repeated_lines(docs).select("text").collect()]
        assert sorted(x.count("\n") + 1 for x in texts) == [n, n]
        return time.monotonic() - started

    seconds(1000)
    assert seconds(40_000) < 3 * max(2, seconds(20_000))
