"""How well the character models tell random strings from names they have not seen."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from tallyrank.llm import secrets
from tallyrank.llm.queries import SECRET_MARGIN

NAMES = [
    "-" * 32, "getElementsByClassNameFromDocument", "file_name_2019_annual_report_final", "/usr/local/share/common-licenses/index",
    "ISBN 978-3-16-148410-0-and-978-0-306-40615-7", "org/apache/spark/sql/catalyst/expressions", "2019-03-14-2019-04-15-2020-05-16",
    "MAX_NUMBER_OF_CONNECTIONS_PER_HOST", "Donaudampfschifffahrtsgesellschaft", "application/x-www-form-urlencoded", "=" * 60,
]


def test_names_stay_and_random_strings_are_found(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    ratios = secrets.train(secrets.labelled_strings(docs.filter("doc_id % 4 <> 2")))
    rng = random.Random(7)
    # Made-up keys, of the letters and digits that real ones have.
    letters = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits]
    keys = ["".join(rng.choices(rng.choice(letters), k=rng.choice([24, 32, 40]))) for _ in range(600)]
    texts = spark.createDataFrame([(t, False) for t in NAMES] + [(t, True) for t in keys], "text string, random boolean")
    found = secrets.find_spans(texts, ratios, margin=SECRET_MARGIN).select("text", "random", (F.size("spans") > 0).alias("found")).collect()
    assert [r.text for r in found if r.found and not r.random] == []
    assert sum(r.found for r in found if r.random) >= 0.98 * len(keys)
    words = F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]+\b"), F.lit(0))
    held_out = docs.filter("doc_id % 4 = 2").select(words.alias("words")).filter(F.size("words") > 2)
    names = held_out.select(F.explode(secrets._names(F.col("words"))).alias("text")).filter(F.char_length("text") >= secrets.SHORTEST)
    alarms, n = secrets.find_spans(names, ratios, margin=SECRET_MARGIN).agg(F.sum((F.size(F.filter("spans", lambda s: s["rank"] == 3)) > 0).cast("int")), F.count(F.lit(1))).first()
    assert n > 1000 and alarms <= 0.002 * n
