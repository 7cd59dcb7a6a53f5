"""Asking services about changed rows and sending patches, with made-up people, addresses and in-process services."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from spark_marts.operators import outside
from spark_marts.plans import enrichment


def test_one_failing_input_is_retried_alone(spark):
    def measure(asked):
        if any(a["place"] == "broken" for a in asked):
            raise ConnectionError("no route")
        return [{"size": len(a["place"])} if a["place"] != "nowhere" else None for a in asked]

    rows = spark.createDataFrame([(1, "here", None), (2, "here", None), (3, "broken", "old"), (4, "nowhere", None), (5, None, None)], "id int, place string, seen string")
    first = outside.enrich_changed(rows, ["place"], "seen", measure, "size int")
    found = {r["id"]: r for r in first.collect()}
    assert {i: r["answer"] and r["answer"]["size"] for i, r in found.items()} == {1: 4, 2: 4, 3: None, 4: None}
    assert found[3]["error"] == "ConnectionError: no route" and found[3]["seen"] == "old"
    assert found[1]["error"] is None and found[1]["seen"] == found[2]["seen"] != found[4]["seen"]
    again = outside.enrich_changed(first, ["place"], "seen", lambda asked: [{"size": 0} for _ in asked], "size int").collect()
    assert [(r["id"], r["answer"]["size"], r["error"]) for r in again] == [(3, 0, None)]
    assert outside.enrich_changed(rows.limit(0), ["place"], "seen", measure, "size int").count() == 0


def test_each_different_input_is_asked_once(spark, tmp_path):
    def noted(asked):
        with open(tmp_path / "asked", "a") as file:
            file.writelines(a["place"] + "\n" for a in asked)
        return [{"size": 1} for _ in asked]
    rows = spark.range(500).select("id", F.concat(F.lit("p"), F.col("id") % 7).alias("place"), F.lit(None).cast("string").alias("seen"))
    found = outside.enrich_changed(rows, ["place"], "seen", noted, "size int", batch_size=2)
    assert (found.count(), found.where("answer.size = 1").count()) == (500, 500)
    assert sorted((tmp_path / "asked").read_text().split()) == [f"p{i}" for i in range(7)]


def test_patches_hold_non_null_fields_in_batches(spark):
    def sender(request, records):
        assert len(records) <= 10 and all(None not in r.values() for r in records)
        return ["refused" if r["id"].endswith("3") else None for r in records]
    rows = [(str(i), "x" if i % 2 else None, i if i % 4 else None) for i in range(95)] + [(None, "x", 1)]
    patches = spark.createDataFrame(rows, "id string, a string, b int")
    runs = [{(r["id"], r["request"], r["fields"], r["error"]) for r in outside.write_patches(patches, "id", sender).collect()} for _ in range(2)]
    assert runs[0] == runs[1], "a second run must repeat the ids of its requests"
    assert {r[0]: json.loads(r[2]) for r in runs[0]} == {k: {f: v for f, v in (("a", a), ("b", b)) if v is not None} for k, a, b in rows if k and (a or b)}
    assert {r[0] for r in runs[0] if r[3]} == {str(i) for i in range(3, 95, 10)}


def test_a_table_that_takes_under_half_fails_the_job(spark):
    patches = spark.createDataFrame([(str(i), i) for i in range(30)], "id string, a int")
    with pytest.raises(outside.PatchesRefused):
        outside.write_patches(patches, "id", lambda request, records: [None if int(r["id"]) < 14 else "no" for r in records])
    assert outside.write_patches(patches, "id", lambda request, records: [None if int(r["id"]) < 15 else "no" for r in records]).count() == 30
    assert outside.write_patches(patches.limit(0), "id", lambda request, records: []).count() == 0


def test_declared_values_win_and_weak_guesses_stay_unused(spark):
    people = [("Ann", "tea")] * 9 + [("ann ", None), ("Ann", "milk"), ("Bo", "tea"), ("Bo", "milk"), ("bo", " "), ("New", None), (None, None), (None, "milk")]
    found = enrichment.best_known_attribute(spark.createDataFrame(people, "name string, drink string"), "drink", "name").collect()
    assert len(found) == len(people)
    assert {(r["name"], r["drink"], r["value"], r["source"]) for r in found} == {
        ("Ann", "tea", "tea", "declared"), ("ann ", None, "tea", "inferred"), ("Ann", "milk", "milk", "declared"), ("Bo", "tea", "tea", "declared"),
        ("Bo", "milk", "milk", "declared"), ("bo", " ", None, None), ("New", None, None, None), (None, None, None, None), (None, "milk", "milk", "declared")}
    shares = {"tea": 10 / 13, "milk": 3 / 13}
    assert next(r["confidence"] for r in found if r["name"] == "ann ") == pytest.approx((9 + 2 * shares["tea"]) / 12)


def test_only_publishable_documents_keep_their_text(spark):
    def annotator(asked):
        return [{"publishable": a["body"] == "good", "topic": a["body"]} if a["body"] != "odd" else {"publishable": "perhaps", "topic": "odd"} for a in asked]
    documents = spark.createDataFrame([(1, "good", None), (2, "bad", None), (3, "odd", None), (4, None, None)], "id int, body string, done string")
    first = enrichment.annotate_documents(documents, "body", "done", annotator)
    found = {r["id"]: r for r in first.collect()}
    assert {i: (r["body"], r["publishable"], r["topic"]) for i, r in found.items()} == {1: ("good", True, "good"), 2: (None, False, "bad"), 3: (None, None, None)}
    assert json.loads(found[3]["rejected"]) == {"publishable": "perhaps", "topic": "odd"} and found[3]["done"] is None
    stored = documents.drop("done").join(first.select("id", "done"), "id")
    assert [r["id"] for r in enrichment.annotate_documents(stored, "body", "done", annotator).collect()] == [3]


def test_contacts_change_only_where_the_table_took_the_patch(spark):
    columns = ("email", *enrichment.ADDRESS, "address_hash", "latitude", "longitude", "birthday", "age")
    street = ("1 Lane", None, "Town", "TS", "1", "XX")
    people = [("a@x", *street, None, None, None, "2000-01-01", "26"), ("b@x", *street, None, "1", "2", "2000-01-01", "3"), ("c@x", *[None] * 6, None, None, None, None, None),
              ("d@x", *street, None, None, None, None, None)]
    contacts = spark.createDataFrame(people, ", ".join(f"{c} string" for c in columns))
    found = {r["email"]: r for r in enrichment.update_contacts(
        contacts, lambda asked: [{"latitude": 5.5, "longitude": 6.5} for _ in asked], lambda request, records: ["locked" if r["email"] == "b@x" else None for r in records]).collect()}
    assert {k: (r["latitude"], r["longitude"], r["age"], r["sent"], r["error"]) for k, r in found.items()} == {
        "a@x": ("5.5", "6.5", "26", True, None), "b@x": ("1", "2", "3", True, "locked"), "c@x": (None, None, None, False, None), "d@x": ("5.5", "6.5", None, True, None)}
    assert found["a@x"]["address_hash"] and found["b@x"]["address_hash"] is None
