"""Personal data and secrets. All identifiers and credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from kosakata.llm import jobs, personal_data, secret_scan


def _spans(row, *fields):
    return sorted((s.start, s.kind, s.stop) for f in fields for s in row[f])


def _plain_personal_data(text):
    """The known forms by plain searches from the left."""
    out = [(m.start(), "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits):
            out.append((m.start(), "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), "phone", m.end()))
    return sorted(out)


def test_luhn():
    assert personal_data.passes_luhn("79927398713") and not personal_data.passes_luhn("79927398710")


def test_known_personal_data_equals_plain_search(spark):
    rng = random.Random(9)
    parts = ["a", "B.c", "@", "@", "x-y", ".", "..", " ", "-", "12", "255.1.", "300", "+6", "(0) ", "4111111111111111", "é", "😀", "00"]
    texts = [None, "", "a@b.c@d.e", "+1 (555) 010-9999", "1.2.3.4.5.6.7.8", "9" * 20_000, "a" * 20_000 + "@",
             "1.2.3." + "0" * 4_000 + "7", "1.2.3." + "9" * 4_000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, known int")
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        assert _spans(row, "known") == _plain_personal_data(texts[row.doc_id] or ""), texts[row.doc_id]


def test_numbers_too_long_to_convert():
    assert personal_data.known_spans("1.2.3." + "0" * 5_000) == [(0, 1, 5_006)]
    assert personal_data.known_spans("1.2.3." + "7" * 5_000) == []


def test_contexts_reveal_unseen_identifiers(spark):
    texts = [f"Sila hubungi saya: user{i}@mail.example dengan segera" for i in range(8)]
    texts += ["Sila hubungi saya: rahim77(at)mail-example dengan segera", "harga hanya 12345,- sahaja"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    learnt = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.stop]) for s in r.learnt] for r in personal_data.find_personal_data(docs).collect()}
    assert learnt.pop(8) == [("email", "rahim77(at)mail-example")]
    assert not any(learnt.values())


def test_frequent_unseen_identifiers_are_learnt(spark):
    texts = [f"Sila hubungi saya: user{i}@mail.example dengan segera" for i in range(8)]
    texts += [f"Sila hubungi saya: rahim{i}(at)mail-example dengan segera" for i in range(9)]
    texts += [f"telefon pejabat kami +60 3 555 10{i} setiap hari" for i in range(10, 14)]
    texts += ["telefon pejabat kami 0171 555 1234 setiap hari", f"Sila hubungi saya: {'x' * 80}(at)1 dengan segera"]
    # Each context is known only by the strings that the one before it revealed.
    texts += [f"Sila hubungi saya: alias-0-{i} dengan segera" for i in range(3)]
    texts += [f"kata{n} nama{n} alias-{k}-{i} akhir{n}" for n in range(6) for k in (n, n + 1) for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    learnt = {texts[r.doc_id][s.start : s.stop]: s.kind for r in personal_data.find_personal_data(docs).collect() for s in r.learnt}
    expected = {f"rahim{i}(at)mail-example" for i in range(9)} | {f"alias-{k}-{i}" for k in range(7) for i in range(3)}
    assert learnt == dict.fromkeys(expected | {"x" * 80 + "(at)1"}, "email") | {"0171 555 1234": "phone"}


def test_known_secrets_equal_plain_search(spark):
    rng = random.Random(10)
    parts = ["token", "SeCret", "api_key", "apikey", "=", ":", " ", '"', "'", "abc", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é😀", "\n", "_"]
    texts = [None, "", "token=token:abcdefg", "ſecret=abcdefgh", *("".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)], "doc_id int, text string, source string")
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for row in secret_scan.find_secrets(docs).collect():
        text = (texts[row.doc_id] or "").replace("ſ", "?")
        expected = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        expected += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert _spans(row, "known") == sorted(expected), text


def test_ownership_tells_live_from_copied(spark):
    live, example = "Zx9kLmN4pQr7StUv2WxYa1", "Ex4mpleKeyF0rTheManual9"
    rows = [(1, f"pakai {live} di sini", "a"), (2, f"ulang {live}", "a"), (3, f"contoh {example}", "a"),
            (4, f"contoh {example}.", "b"), (5, "password=rahsia123", "a"), (6, "password=rahsia123", "b"), (7, None, None)]
    found = {r.doc_id: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert {i for i, r in found.items() if r.owned} == {1, 2} and _spans(found[1], "owned") == [(6, "owned", 28)]
    assert [found[i].n_copied for i in range(1, 8)] == [0, 0, 0, 0, 1, 1, 0]


def test_mirrored_texts_do_not_make_a_key_an_example(spark):
    live, example = "Zx9kLmN4pQr7StUv2WxYa1", "Ex4mpleKeyF0rTheManual9"
    rows = [(1, f"pakai {live} di sini", "a"), (2, f"use {live} here", "a"), (3, f"use {live} here", "b"),
            (4, f"contoh {example}", "a"), (5, f"contoh {example}", "b"), (6, f"lihat {example}", "b"), (7, f"cuba {example}", "c")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert {r.doc_id for r in found if r.owned} == {1, 2, 3}


def test_one_text_copied_by_many_owners_is_an_example(spark):
    example, mirrored = "Ex4mpleKeyF0rTheManual9", "Zx9kLmN4pQr7StUv2WxYa1"
    rows = [(i, f"contoh {example}", f"s{i}", "r") for i in range(5)] + [(5, f"pakai {mirrored}", "a", "r"), (6, f"pakai {mirrored}", "b", "r")]
    # Many repositories of one owner are no copies; several of another owner are.
    rows += [(10 + i, "kunci Qw8eRtY6uIoP4aSdF2gH", "c", f"r{i}") for i in range(6)]
    rows += [(20 + i, "kunci Mn7bVcX5zLkJ3hGfD1sA", "d" if i else "c", f"r{i}") for i in range(3)] + [(23, "lain Mn7bVcX5zLkJ3hGfD1sA", "c", "r0")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, repository string")
    found = secret_scan.find_secrets(docs, repository="repository").collect()
    assert {r.doc_id for r in found if r.owned} == {5, 6, *range(10, 16)}


def test_rows_with_one_id_keep_their_own_spans(spark):
    docs = spark.createDataFrame([(1, "pakai Zx9kLmN4pQr7StUv2WxYa1", "a"), (1, "tiada apa", "a")], "doc_id int, text string, source string")
    assert sorted(len(r.owned) for r in secret_scan.find_secrets(docs).collect()) == [0, 1]


def test_keys_in_several_languages_of_one_source(spark, scratch):
    live = "Zx9kLmN4pQr7StUv2WxYa1"
    docs = spark.createDataFrame([(1, f"use {live}", "en", "a"), (2, f"mit {live}", "de", "a")], "doc_id int, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert all("owned" in r.spans for r in jobs.scan_secrets(spark, scratch).collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id int, text string, source string")
    assert secret_scan.find_secrets(docs).count() == 0 and personal_data.find_personal_data(docs).count() == 0
    assert secret_scan.find_secrets(docs.withColumn("known", F.lit(1))).columns == ["doc_id", "known", "owned", "n_copied"]
