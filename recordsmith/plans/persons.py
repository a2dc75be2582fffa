"""Finding persons by name: a list of typed names in all registries, and the same person across registries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordsmith.operators.graph import connected_components
from recordsmith.operators.names import name_form, one_edit_apart
from recordsmith.plans.versions import LICENSEE, all_captures, captured_records
from recordsmith.session import materialize
from recordsmith.sources import tables as t

# Words of profession titles that say a rank or a form of work, not the field.
GENERAL_WORDS = ("advanced", "aide", "apprentice", "assistant", "associate", "board", "certified", "general", "license",
                 "licensed", "practice", "practitioner", "professional", "registered", "specialist", "technician",
                 "technologist", "temporary", "therapist", "therapy")
# Titles of one field share an opening this long: 'nurse' and 'nursing'.
FIELD_LETTERS = 4


def look_up_names(typed: DataFrame, records: DataFrame) -> DataFrame:
    """Licensees of ``records`` whose name is a typed one or differs from it by one character.

    ``typed`` has one column of names in the form of ``name_form``; blank ones
    find nothing.  Of a licensee's several names the nearest is shown, of equally
    near ones the first in the alphabet.
    """
    names = records.where("fullName is not null").select(*LICENSEE, "fullName").distinct()
    names = materialize(names.withColumn("other", name_form(F.col("fullName"))).where("other <> ''"), "names")
    found = one_edit_apart(typed.toDF("typed").where("typed <> ''"), names.select("other"))
    nearest = found.join(names, "other").groupBy(F.col("text").alias("typed"), *LICENSEE).agg(
        F.min(F.struct("edits", "fullName")).alias("name"))
    return nearest.select("typed", *LICENSEE, "name.fullName", "name.edits")


def _fields(profession: Column) -> Column:
    """Openings of the words that say a profession's field; all words if each of them is general."""
    words = F.filter(F.split(name_form(profession), " "), lambda word: F.length(word) > 2)
    telling = F.filter(words, lambda word: ~word.isin(*GENERAL_WORDS))
    return F.array_distinct(F.transform(F.when(F.size(telling) > 0, telling).otherwise(words),
                                        lambda word: F.substring(word, 1, FIELD_LETTERS)))


def licensee_matching(records: DataFrame) -> DataFrame:
    """Licensees who appear in two or more registries, with a shared ``person_id``.

    Two licensees are one person if their names (without initials) and cities
    together differ by at most one character and their professions share a
    field, as 'Veterinarian' and 'Veterinary Medicine' do.  Records without a
    name, a city or a profession match nobody.  Equal persons are linked through
    what they share, never pair by pair, so a common name costs one group.
    """
    given = F.array_join(F.filter(F.split(name_form(F.col("fullName")), " "), lambda word: F.length(word) > 1), " ")
    people = (records.select(*LICENSEE, "fullName", "city", "profession").dropna().distinct()
              .select("*", given.alias("name"), name_form(F.col("city")).alias("place"), _fields(F.col("profession")).alias("fields"))
              .where("name <> '' and place <> '' and size(fields) > 0")
              .withColumn("who", F.concat_ws("|", "name", "place")))
    people = materialize(people.drop("name", "place"), "people")
    near = one_edit_apart(people.select("who"), people.select("who")).where("text < other")
    spots = people.select("who", F.explode("fields").alias("field")).distinct()

    def node(who: str, field: str) -> Column:
        return F.concat_ws("|", who, field)

    alike = (near.join(spots.toDF("text", "field"), "text").join(spots.toDF("other", "field"), ["other", "field"])
             .select(node("text", "field").alias("a"), node("other", "field").alias("b")))
    # Fields named by one profession belong together: each leads to the first.
    same = people.select("who", F.array_min("fields").alias("first"), F.explode("fields").alias("field")).select(
        node("who", "field").alias("a"), node("who", "first").alias("b")).distinct()
    persons = connected_components(alike.unionByName(same))
    own = people.withColumn("node", F.concat_ws("|", "who", F.array_min("fields")))
    linked = own.join(persons, "node", "left").select(
        F.sha2(F.coalesce("component", "node"), 256).substr(1, 16).alias("person_id"), *LICENSEE, "fullName", "city", "profession")
    linked = materialize(linked, "persons")
    spread = linked.groupBy("person_id").agg(F.count_distinct("source").alias("registries")).where("registries > 1")
    return linked.join(spread, "person_id").select(
        "person_id", "registries", *LICENSEE, "fullName", "city", "profession")


def licensee_matching_job(spark: SparkSession, root: str) -> DataFrame:
    return licensee_matching(captured_records(all_captures(spark, root), t.read_registries(spark, root)))
