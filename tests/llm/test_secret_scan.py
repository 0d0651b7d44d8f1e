"""Secret findings: held-out accuracy on credentials made up for the test, and odd rows."""

import hashlib
import random
import string

from pyspark.sql import functions as F

from shelfwise.llm.secret_scan import candidates, scan_secrets


def made_up(rng, i):
    """A text with one made-up credential or harmless value: (text, value, is_secret)."""
    kinds = [
        (True, "password=", "".join(rng.choices(string.ascii_letters + string.digits, k=20))),
        (True, "", "AKIA" + "".join(rng.choices(string.ascii_uppercase + string.digits, k=16))),
        (False, "", "".join(rng.choices(string.digits, k=16))),
        (False, "commit ", "".join(rng.choices("0123456789abcdef", k=40))),
        (False, "", rng.choice(["ordinarylongword", "anotherverylongword"])),
    ]
    secret, before, value = kinds[i % len(kinds)]
    return f"some text here {before}{value} and more", value, secret


def digest(value):
    return hashlib.sha256(value.encode()).hexdigest()


def test_held_out_accuracy(spark):
    rng = random.Random(9)
    rows = [made_up(rng, i) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "src/app", 0) for i, (t, _, _) in enumerate(rows)], "doc_id bigint, text string, source string, length int")
    labelled = spark.createDataFrame([(digest(v), s) for _, v, s in rows[:200]], "digest string, is_secret boolean")
    got = {(r.doc_id, r.digest): r.is_secret for r in scan_secrets(docs, labelled).collect()}
    assert set(got) == {(i, digest(v)) for i, (_, v, _) in enumerate(rows)}
    assert sum(got[i, digest(v)] == s for i, (_, v, s) in enumerate(rows) if i >= 200) >= 195


def test_names_before_a_spaced_equals_sign_tell_secrets(spark):
    rng = random.Random(5)
    values = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(200)]  # made up, the secrets among them too
    rows = [(i, f'some text {("token", "commit")[i % 2]} = "{v}" and more', "src/app") for i, v in enumerate(values)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    labelled = spark.createDataFrame([(digest(v), i % 2 == 0) for i, v in enumerate(values[:100])], "digest string, is_secret boolean")
    assert {r.doc_id: r.is_secret for r in scan_secrets(docs, labelled).collect()} == {i: i % 2 == 0 for i in range(200)}


def test_short_and_punctuated_values_after_a_credential_name(spark):
    run = "0123456789abcdef"
    texts = {  # made up
        "password=hunter2horse9": ["hunter2horse9"],
        "password=Tr0ub4dor&3xyz!Qw9z#Lm2p": ["Tr0ub4dor&3xyz!Qw9z#Lm2p"],
        'the db_passwd = "a.b!c", next': ["a.b!c"],
        '{"api_key": "x1"}': ["x1"],
        f"TOKEN: {run}": [run],
        f"auth=a!{run}": [run, f"a!{run}"],
        "passwords are words: many": [],
        "a=b c: d secret": [],
        "key=": [],
        "keykey" * 50_000 + "=": ["keykey" * 50_000 + "="],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("source", F.lit("a"))
    got = {i: [] for i in range(len(texts))}
    for r in candidates(docs, "doc_id", "text", "source").collect():
        got[r.id].append(r.value)
    assert list(got.values()) == list(texts.values())


def test_odd_rows(spark):
    value = "AKIA" + "Q7" * 8  # made up
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (3, f"k={value},{value}2", None), (3, f"k={value},{value}2", None)], "doc_id bigint, text string, source string")
    labelled = spark.createDataFrame([(digest(value), True), (digest(value), None)], "digest string, is_secret boolean")
    assert [(r.doc_id, r["at"], r.probability) for r in scan_secrets(docs, labelled).collect()] == [(3, 0, 1.0)] * 4
    assert {r.probability for r in scan_secrets(docs, labelled.limit(0)).collect()} == {0.5}
    assert scan_secrets(docs.limit(0), labelled).count() == 0
