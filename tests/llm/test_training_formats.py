"""Chat transcripts, fill-in-the-middle and the filter audit, against plain versions of each.

All messages and documents below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat, fill_middle, filter_audit, queries
from ledgerline.llm.common import ship_package

EVENTS = "conv_id long, turn long, message long, seq long, kind string, role string, text string, loss string"
SPACE = r"\x20\x09-\x0D"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


# ---- chat transcripts -------------------------------------------------------------------

FINAL = {
    # Control strings of the template, backslashes at the ends, empty and odd turns.
    1: [("system", r"\### a </turn>"), ("user", "\n</turn>\n### assistant\n\\"), ("assistant", "\\\\### </turn>\n</turn>")],
    2: [("user", ""), ("assistant", "")],
    3: [("", "no role"), ("to\\ol\n### x", "odd role"), ("assistant", "é 😀 ### #### ")],
    None: [("user", "no id")],
    9: [("user" if k % 2 else "assistant", f"turn {k} " * 40) for k in range(300)],
}


def log_of(final):
    """Events that end in the given messages, after drafts, edits and a deleted message."""
    out = []
    for conv, turns in final.items():
        for turn, (role, text) in enumerate(turns):
            cut = len(text) // 2
            steps = [
                [("delta", role, text[:cut]), ("delta", None, text[cut:])],
                [("delta", role, "draft"), ("regenerate", None, None), (None, None, text)],
                [("delta", role, "typo"), ("edit", None, text), ("delta", None, None)],
            ][turn % 3]
            out += [(conv, turn, turn, seq, *step, "clash") for seq, step in enumerate(steps)]
        out += [(conv, 1, 1000, 0, "delta", "user", "gone", "clash"), (conv, 1, 1000, 1, "delete", None, None, "clash")]
    return out


@pytest.mark.parametrize("row_chars", [chat.ROW_CHARS, 500])
def test_transcripts_read_back_as_the_final_messages(spark, row_chars):
    events = spark.createDataFrame(log_of(FINAL), EVENTS).orderBy(F.rand(3))
    chats = chat.format_chats(events, row_chars)
    rows = sorted(chats.collect(), key=lambda r: (r.conv_id or 0, r.turn, r.message))
    for conv, turns in FINAL.items():
        mine = [r for r in rows if r.conv_id == conv]
        assert [t for r in mine for t in chat.read_turns(r.text)] == turns
        masked = [chat.unescape(r.text[s.start : s.end]) for r in mine for s in r.loss]
        assert masked == [text for role, text in turns if role == "assistant"]
    got = {r.conv_id: r for r in chat.fingerprint_chats(chats).collect()}
    assert len(got) == len(FINAL)
    for conv, turns in FINAL.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))
        assert got[conv].formatted_chars == sum(len(r.text) for r in rows if r.conv_id == conv)


def test_an_empty_log_gives_no_transcripts(spark):
    assert queries.chat_fingerprints(spark.createDataFrame([], EVENTS)).count() == 0


# ---- fill in the middle -------------------------------------------------------------------

DOCS = "doc_id long, text string, lang string, n long, form string, part string, E string"


def units(text):
    return re.findall(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text)


@pytest.mark.parametrize("text", ["a", " ", "  a b  ", "é　x y\n", "one two  three\t", "x" * 50 + " yy " * 40, "😀 " * 33])
def test_cuts_are_where_plain_splitting_puts_them(text):
    for block in (1, 3, 16, 4096):
        index = fill_middle.CutIndex(text.encode(), block)
        assert index.n == len(units(text))
        for k in range(index.n + 1):
            before = "".join(units(text)[:k])
            assert index.cut(k) == (len(before.encode()), len(before))


def test_rearranged_documents(spark):
    texts = [None, "", " ", "has <S> marker", "ends with <", " é 😀 words here\n", "word " * 30_000]
    rows = [(k, texts[k % 7] if k < 40 else f" w{k} é  v{k}\tlast {'z ' * (k % 9)}") for k in range(400)] + [(None, "no id"), (50, "twice"), (50, "twice")]
    docs = spark.createDataFrame([(i, t, "x", 1, "y", "z", "e") for i, t in rows], DOCS).repartition(3)
    made = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restored_text(F.col("text"), F.col("form")))
    want = Counter()
    for i, text in rows:
        text = text or ""
        parts = units(text)
        h = [int(sha(f"42:{'' if i is None else i}")[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(parts) + 1) for x in h[:2])
        p, m, s = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            want[i, len(parts), "plain", text, None, None, text] += 1
        elif h[3] % 100 < 80:
            want[i, len(parts), "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m), text] += 1
        else:
            want[i, len(parts), "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m), text] += 1
    assert Counter(tuple(r) for r in made.collect()) == want
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


# ---- filter audit ---------------------------------------------------------------------------


def plain_audit(docs, good, toxic):
    """Apply the filters one after the other, in every order."""
    fails = []
    for i, text, part in docs:
        text = text or ""
        words = re.findall(rf"[^{SPACE}]+", text)
        fails.append((part or "", i in good, i in toxic, {
            *("A" * (len(words) < 200)), *("B" * (100 * len(set(words)) < 50 * len(words))),
            *("C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text))), *("D" * bool(re.search(r"[#$%&*|]", text))),
            *("E" * any((o or "") == text and j < i for j, o, _ in docs)),
        }))
    rows, sums = {}, Counter()
    for part in {f[0] for f in fails}:
        for order in permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[3]]
                left = [f for f in left if name not in f[3]]
                mine = [f for f in fails if f[0] == part and name in f[3]]
                sums[part, name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), len(mine) - len(gone), sum(f[3] == {name} for f in mine),
                    sum(f[1] for f in gone), sum(f[2] for f in gone),
                ]
    return {(*key, *row, sums[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_filter_audit_equals_filtering_in_every_order(spark, tmp_path):
    long = " ".join(f"word{k}" for k in range(250))
    texts = [long, long + " SHOUTED" * 40, "same " * 300, long + " 5%", "a & B", None, "", long.upper(), long + "\n"]
    docs = [(k, texts[(k * k + k // 7) % len(texts)], ("en", "de", None)[k % 3]) for k in range(60)]
    good, toxic = {k for k in range(60) if k % 4 == 1}, {k for k in range(60) if k % 5 == 2}
    spark.createDataFrame([(i, t, p, 1, "y", "z", "e") for i, t, p in docs], DOCS).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k in good), int(k in toxic)) for k in range(0, 60) if k in good | toxic], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = queries.filter_interactions(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == 3 * 120 * 5 and set(rows) == plain_audit(docs, good, toxic)


def test_repeated_rows_and_null_ids_in_the_filter_audit(spark):
    rows = [(5, "t"), (5, "t"), (7, "t"), (None, "t"), (None, "only nulls"), (None, "only nulls")]
    flagged = filter_audit.flag_documents(spark.createDataFrame([(i, t, "x", 1, "y", "z", "e") for i, t in rows], DOCS))
    assert Counter((r.doc_id, r.E) for r in flagged.collect()) == {(5, False): 2, (7, True): 1, (None, True): 1, (None, False): 2}
    empty = filter_audit.flag_documents(spark.createDataFrame([], DOCS)).selectExpr("*", "true AS good", "true AS toxic")
    assert filter_audit.audit_filters(empty, "ABCDE").count() == 0


def test_long_texts_are_counted_in_chunks(monkeypatch):
    monkeypatch.setattr(filter_audit, "_CHUNK", 7)
    text = b" one two  two three\nextraordinarily long words  "
    assert filter_audit._word_counts(text) == (7, 6) and filter_audit._word_counts(b"") == (0, 0)
