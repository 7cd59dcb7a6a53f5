"""What outside services know about contacts and documents, and sending it back to the contact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.outside import Provider, Sender, enrich_changed, write_patches
from ..sources.tables import read_table
from . import contacts as C

ADDRESS = ("address_line1", "address_line2", "address_city", "address_state", "address_zip", "address_country")
#: Contact fields that the update job fills.
UPDATED = ("address_hash", "latitude", "longitude", "age")
VERDICT = "publishable boolean, topic string, summary string"


def located_contacts(contacts: DataFrame, geocoder: Provider) -> DataFrame:
    """Contacts whose address changed since it was last located, with ``answer`` (latitude, longitude) or ``error``.

    ``address_hash`` moves to the new address only where the geocoder answered, so failed addresses are looked up again next time.
    """
    keyed = C.with_address_key(contacts).withColumn("address_hash", F.lower("address_hash"))
    return enrich_changed(keyed, ADDRESS, "address_hash", geocoder, "latitude double, longitude double", key=F.col("address_key")).drop("address_key")


def update_contacts(contacts: DataFrame, geocoder: Provider, sender: Sender) -> DataFrame:
    """Locate changed addresses, correct ages, send both to the contact table, and return all contacts as they now are there.

    Two different values for one field of an email are a conflict, and neither is sent. ``sent`` tells whether a patch went out for the
    email, ``error`` why the table refused it. Refused patches don't change the contact, so the next run makes them again.
    """
    found = located_contacts(contacts, geocoder).where("error IS NULL").select("email", "address_hash", "answer.latitude", "answer.longitude")
    ages = C.age_updates(contacts).select("email", "age")
    merged = C.merge_patches(C.patch_rows(found, "email", "geocode").unionByName(C.patch_rows(ages, "email", "age"))).where(~F.col("conflict"))
    outcomes = write_patches(merged.groupBy("email").pivot("field", list(UPDATED)).agg(F.first("value")), "email", sender)
    fields = F.from_json("fields", ", ".join(f"{c} string" for c in UPDATED))
    taken = outcomes.where("error IS NULL").select("email", fields.alias("new")).select("email", "new.*")
    told = outcomes.select("email", F.lit(True).alias("sent"), "error")
    return C.overlay_patch(contacts, taken).select("email", *UPDATED).join(told, "email", "left").withColumn("sent", F.coalesce("sent", F.lit(False)))


def best_known_attribute(people: DataFrame, declared: str, name: str, least: float = 0.75, prior: float = 2.0) -> DataFrame:
    """What people say about themselves, or else what their name tells: adds ``value``, ``source`` and ``confidence``.

    A non-blank ``declared`` value always wins (source ``declared``, confidence 1). For the others, the value that is most frequent among people
    of the same name is taken (source ``inferred``) if its smoothed share is at least ``least``; else value and source are null, and
    ``confidence`` tells how near it came. Smoothing adds ``prior`` people who are spread like everybody. Names are compared in lower case and trimmed.
    """
    rest = people.drop("value", "source", "confidence", "_name", "_told", "_best")
    told = F.trim(F.col(declared).cast("string"))
    named = rest.withColumn("_name", F.lower(F.trim(name))).withColumn("_told", F.when(told != "", told))
    counts = named.where("_told IS NOT NULL").groupBy("_name", "_told").agg(F.count(F.lit(1)).alias("n"))
    everybody = counts.agg(F.sum("n")).first()[0] or 1
    shares = counts.groupBy("_told").agg((F.sum("n") / everybody).alias("share"))
    totals = counts.groupBy("_name").agg(F.sum("n").alias("total"))
    sure = (F.col("n") + prior * F.col("share")) / (F.col("total") + prior)
    best = counts.join(shares, "_told").join(totals, "_name").groupBy("_name").agg(F.max(F.struct(sure.alias("confidence"), F.col("_told").alias("value"))).alias("_best"))
    found = named.join(best, "_name", "left")
    known, likely = F.col("_told").isNotNull(), F.col("_best.confidence") >= least
    return found.select(*rest.columns, F.when(known, F.col("_told")).when(likely, F.col("_best.value")).alias("value"),
                        F.when(known, "declared").when(likely, "inferred").alias("source"),
                        F.when(known, 1.0).otherwise(F.col("_best.confidence")).alias("confidence"))


def annotate_documents(documents: DataFrame, text: str, stored_key: str, annotator: Provider) -> DataFrame:
    """A verdict for each document that has none for its present text: the fields of ``VERDICT``.

    The text itself is returned only where the verdict says that it may be published, else it is null. Answers that don't fit the
    schema give null fields and stand in ``rejected``. ``stored_key`` moves only with a verdict: store it, and finished documents aren't sent again.
    """
    fields = ("publishable", "topic", "summary")
    found = enrich_changed(documents.drop(*fields), [text], stored_key, annotator, VERDICT)
    shown = F.when(F.col("answer.publishable"), F.col(text)).alias(text)
    return found.select(*(shown if c == text else c for c in found.columns if c not in ("answer", "error", "rejected")), "answer.*", "error", "rejected")


def best_known_attribute_job(spark: SparkSession, root: str) -> DataFrame:
    """Country of each contact: as given in the address, else as the first name tells, where that is clear enough."""
    contacts = read_table(spark, root, "audience_export").select("email", "first_name", "address_country")
    return best_known_attribute(contacts, "address_country", "first_name")
