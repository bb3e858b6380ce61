"""Tokens, pseudonyms, fingerprints and classifiers."""

from __future__ import annotations

import os
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchside.llm import bpe, jobs, labelled, order_minhash, pseudonyms, toxicity

ODD = [
    None, "", "  a  b \n\n c\t d e　f", "a" * 3001, "<|endoftext|>x <|endoftext|>", "don't I'll we've 'tis  ",
    "\x1c!\x1c a", "héllo 日本語 🎉🎉", "\r\n\r\n x \n y\n", "1234 5678a9 ½ ²", "the cat " * 50,
]


def test_tokens_equal_the_library_and_decode_to_the_text(spark, data_dir):
    texts = ODD + [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = jobs.vocabulary()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = bpe.decode(bpe.encode(docs, F.col("doc_id"), F.col("text"), words), words).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["key"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["text"] == text


# All values are made up for the test.
PRIVATE = {
    "pay 4111 1111 1111 1111 now": r"pay \d{4} \d{4} \d{4} \d{4} now",
    "pay 4111111111111111, now": r"pay \d{16}, now",
    "call +1 (017) 555-7713.": r"call \+1 \(\d{3}\) \d{3}-\d{4}\.",
    "from 129.38.82.6": r"from \d{3}\.\d\d\.\d\d\.\d",
    "to jo.23@mail3.example.com": r"to [a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.[a-z]{3}",
    "on 2024-02-29": r"on \d{4}-\d\d-\d\d",
    'token = "99168226c4d3cee7e953"': r'token = "[0-9a-z]{20}"',
    "token=1234567812345678": r"token=\d{16}",
    "call (555) 123-4567": r"call \(\d{3}\) \d{3}-\d{4}",
    "call 555-123-4567 or": r"call \d{3}-\d{3}-\d{4} or",
    "call 030 12345678": r"call \d{3} \d{8}",
    "born 31.12.1985.": r"born [0-3]\d\.[01]\d\.\d{4}\.",
    "born 12/31/1985": r"born [01]\d/[0-3]\d/\d{4}",
    "born 3/4/1985": r"born \d/\d/\d{4}",
    "at 1985-12-31T10:00": r"at \d{4}-[01]\d-[0-3]\dT10:00",
    "pay 3782 822463 10005": r"pay \d{4} \d{6} \d{5}",
    "to DE89 3704 0044 0532 0130 00 EUR": r"to DE\d\d( \d{4}){4} \d\d EUR",
    "to GB29NWBK60161331926819": r"to GB\d\d[A-Z]{4}\d{14}",
    "password: hunter2": r"password: [a-z]{6}\d",
    "password: " + "aB3$" * 50: r"password: ([a-z][A-Z]\d\$){50}",
    "number 123-45-6789": r"number \d{3}-\d\d-\d{4}",
    "call 0049 30 12345678": r"call 0049 \d\d \d{8}",
    "born 1985/12/31": r"born \d{4}/[01]\d/[0-3]\d",
    "born 31 December 1985": r"born \d\d? [A-Z][a-z]+ \d{4}",
    "born May 3, 1985": r"born [A-Z][a-z]+ \d\d?, \d{4}",
    "Bearer abcdefgh12345678.xyz_9": r"Bearer [a-z]{8}\d{8}\.[a-z]{3}_\d",
    "at 2001:db8:0:0:8:800:200c:417a": r"at [0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]:[0-9a-f]:[0-9a-f]:[0-9a-f]{3}:[0-9a-f]{4}:[0-9a-f]{4}",
    "at fe80:1::2f": r"at [0-9a-f]{4}:[0-9a-f]::[0-9a-f]{2}",
}
CLEAN = [None, "", "no data", "number 1234567812345678", "on 2024-02-30", "version 4.0.", "a: b = c", "on 31.02.1985", "to DE88 3704 0044 0532 0130 00"]


def test_private_data_keeps_its_format(spark):
    rows = [*PRIVATE, *CLEAN]
    column = pseudonyms.pseudonymised(F.col("text"), "key")
    found = spark.createDataFrame([(t,) for t in rows], "text string").select("text", column.alias("new")).collect()
    new = {r["text"]: r["new"] for r in found}
    for text, pattern in PRIVATE.items():
        assert new[text] != text and re.fullmatch(pattern, new[text])
    assert all(new[text] == text for text in CLEAN)
    account = re.sub(r"to | EUR| ", "", new["to DE89 3704 0044 0532 0130 00 EUR"])
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    digits = [re.sub(r"\D", "", new[t]) for t in list(PRIVATE)[:2]]
    assert digits[0] == digits[1]
    assert spark.sql(f"select luhn_check('{digits[0]}')").first()[0]


def test_equal_values_stay_linked_however_they_are_written(spark):
    # Made-up numbers and addresses.
    same = [
        ["+1 555 123 4567", "+15551234567", "+1 (555) 123-4567", "001 555 123 4567", "(555) 123-4567", "555-123-4567"],
        ["+49 30 12345678", "0049 30 12345678", "030 12345678"],
        ["Jo.Doe@Example.com", "jo.doe@example.com", "JO.DOE@EXAMPLE.COM"],
        ["1985-12-31", "1985/12/31", "31 December 1985", "December 31, 1985", "31.12.1985"],
    ]
    rows = spark.createDataFrame([(i, t) for i, group in enumerate(same) for t in group], "i int, text string")
    new = {r["text"]: r["new"] for r in rows.select("text", pseudonyms.pseudonymised(F.col("text"), "key").alias("new")).collect()}
    assert len({re.sub(r"\D", "", new[t])[-10:] for t in same[0]}) == 1
    assert len({re.sub(r"\D", "", new[t])[-10:] for t in same[1]}) == 1
    assert len({new[t].lower() for t in same[2]}) == 1 and new[same[2][0]] != same[2][0]
    read = [datetime.strptime(new[t], form) for t, form in zip(same[3], ["%Y-%m-%d", "%Y/%m/%d", "%d %B %Y", "%B %d, %Y", "%d.%m.%Y"], strict=True)]
    assert len(set(read)) == 1


def test_pseudonyms_of_different_values_differ(spark):
    days = spark.sql("select explode(sequence(date'1990-01-01', date'2000-12-31')) as day").select(
        F.col("day").cast("string").alias("day")
    )
    assert days.select(pseudonyms.pseudonymised(F.col("day"), "key")).distinct().count() == days.count()


def test_addresses_are_permuted_one_to_one(spark):
    rows = spark.range(256).crossJoin(spark.range(0, 256, 5).toDF("n")).selectExpr("concat_ws('.', 10, id, n, 7) as text")
    new = rows.select("text", pseudonyms.pseudonymised(F.col("text"), "key").alias("new"))
    numbers = F.transform(F.split("new", r"\."), lambda x: x.cast("int"))
    assert new.select("new").distinct().count() == rows.count()
    assert new.where((F.length("new") != F.length("text")) | (F.array_max(numbers) > 255)).count() == 0


def test_signatures_follow_content_and_order(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words), " ".join(words[:270] + ["x"] * 30), " ".join(words[150:] + words[:150]), " ".join(words[::-1]), "", None]
    rows = spark.createDataFrame([(" ".join(words), t) for t in texts], "a string, b string")
    signed = rows.select(order_minhash.signature(F.col("a")).alias("a"), order_minhash.signature(F.col("b")).alias("b"))
    same, edited, moved, reversed_, empty, null = (
        r[0] for r in signed.select(order_minhash.likeness(F.col("a"), F.col("b"))).collect()
    )
    assert same == 1 and 1 > edited > 0.5 and edited > moved > reversed_ and empty == null == 0


@pytest.mark.parametrize(
    ("scores", "length", "expected"),
    [
        ([], 5, []),
        ([(2, 3.0)], 5, [(2, 3, 3.0)]),
        ([(0, 1.0), (1, 1.0)], 2, [(0, 2, 2.0)]),
        ([(0, 1.0), (50, 1.0)], 60, [(0, 1, 1.0), (50, 51, 1.0)]),
        ([(0, 1.0), (3, 2.0)], 9, [(0, 4, 2.6)]),
    ],
)
def test_segments(scores, length, expected):
    assert [(a, b, round(s, 6)) for a, b, s in toxicity.segments(scores, length, -0.2)] == expected


def test_classifiers_on_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    for job, label in ((jobs.document_quality, "quality"), (jobs.document_toxicity, "toxic")):
        scored = job(spark, f"{data_dir}/sf0.1")
        tested = scored.where("held_out").join(labels, "doc_id").select("predicted", F.col(label).alias("label")).toPandas()
        assert len(tested) > 500
        assert (tested["predicted"] == tested["label"]).mean() > 0.97
        found, meant = tested["predicted"] == 1, tested["label"] == 1
        assert (found & meant).sum() > 0.88 * meant.sum()
        assert (found & meant).sum() > 0.97 * found.sum()


def test_whole_words_and_telling_stems_decide(spark):
    # Texts and insults are made up for the test.
    rng = random.Random(4)
    plain = lambda: rng.choices([f"w{i}" for i in range(200)], k=40)
    rows = [(i, " ".join([*plain(), "pathetic,", f"zorp{rng.choice('abcdefgh')}{rng.choice('rstuvw')}"] * (i % 4 == 0) + plain()), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs)
    asked = ["(pathetic!", "zorpxyz", "paths", "path", "w7"]
    texts = spark.createDataFrame([(w, f"w1 w2 {w} {w} {w} w3") for w in asked], "word string, text string")
    found = texts.select("word", toxicity.toxic_passages(F.col("text"), model)["passages"].alias("passages")).collect()
    assert {r["word"]: [(p["first"], p["after"]) for p in r["passages"]] for r in found} == {
        "(pathetic!": [(2, 5)], "zorpxyz": [(2, 5)], "paths": [], "path": [], "w7": [],
    }


def test_training_sample_leaves_out_the_held_out_fold(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/odd/{t}.parquet") for t in ("documents", "labels"))
    sample = labelled.training_sample(docs, labels, "quality", 50)
    assert 0 < sample.count() <= 50
    assert sample.where(labelled.held_out(F.col("doc_id"))).count() == 0
