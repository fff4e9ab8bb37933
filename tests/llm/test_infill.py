"""Fill-in-the-middle texts against a plain version, and back again."""

from __future__ import annotations

import hashlib
import re

import pytest

from shelterflow.llm import infill


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with a column whose name clashes with results."""
    texts = [None, "", "one line", "\n", "\n\n\n", "a\nb\n", "é\n日本 line\n\nlast", "has <P> inside\nx",
             "x\n" * 40_000, "\x00 zero\nbyte", "<M", "no end\r\nmore\r"]
    rows = [(k * 10 + n, text, "x") for k, text in enumerate(texts) for n in range(6)]
    rows += [(None, "a\nb\nc", "x"), (20, "one line", "x"), (20, "other\ntext", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(2)


@pytest.mark.parametrize("percent,spm_percent", [(100, 50), (60, 20)])
def test_equals_plain_version(docs, percent, spm_percent):
    rows = infill.transform(docs, ["doc_id", "text", "form"], percent=percent,
                            spm_percent=spm_percent).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text, doc_id = row.document.text or "", row.document.doc_id
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        hashed = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(hashed[8 * k:8 * k + 8], 16) for k in range(4))
        first, last = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in
                                  (lines[:first], lines[first:last], lines[last:]))
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
            want = "plain", None, None, text
        elif h4 % 100 < spm_percent:
            want = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            want = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == (
            len(lines), *want)
        assert row.output_sha256 == hashlib.sha256(row.output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(docs):
    assert infill.transform(docs.limit(0), ["doc_id"]).count() == 0


def test_pieces_are_cut_and_put_back():
    text = b"prefix\nmiddle\nsuffix"
    prefix, middle, suffix = infill.Piece(memoryview(text), 0, len(text)).cut(7, 14)
    marks = [infill.Piece(memoryview(b"<P><S><M>"), 3 * k, 3) for k in range(3)]
    parts = {infill.PREFIX: prefix, infill.MIDDLE: middle, infill.SUFFIX: suffix}
    for form in infill.FORMS:
        output = b"".join(p.bytes() for p in infill.arrange(parts, marks, form))
        assert b"".join(p.bytes() for p in infill.restore(output, form)) == text
