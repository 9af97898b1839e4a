"""The combined view, the streaming jobs with a restart, and the database round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from mailyard import schemas
from mailyard.operators.entities import flatten_annotations, pivot_mentions
from mailyard.plans import views
from mailyard.plans.entities import entities_from_tagger_output
from mailyard.session import fresh_folder
from mailyard.sources.tables import read_table
from mailyard.store import TableStore, conform
from mailyard.streaming import jobs


def test_view_keeps_every_message_and_nulls_for_unanalysed(spark, odd):
    view = views.enriched_view(spark, odd)
    emails = read_table(spark, odd, "emails")
    assert view.count() == emails.count()
    assert spark.sql(f"SELECT count(*) FROM {views.VIEW_NAME}").collect()[0][0] == emails.count()
    scored = read_table(spark, odd, "spam_scores").select("id").distinct()
    unscored = view.join(scored, "id", "left_anti")
    assert unscored.filter(F.col("is_spam").isNotNull()).count() == 0
    summary = views.summarise_by_language(view)
    assert summary.agg(F.sum("messages")).collect()[0][0] == emails.count()


def _land(spark, df, parts):
    folder = fresh_folder(spark, "landing-test")
    df.repartition(parts).write.parquet(folder)
    return folder


def test_entity_stream_holds_the_batch_result(spark, odd):
    tagged = conform(read_table(spark, odd, "ner_output"), schemas.NER_OUTPUT)
    landing, checkpoint = _land(spark, tagged, 3), fresh_folder(spark, "checkpoint-test")
    store = TableStore(spark, fresh_folder(spark, "store-test"))

    def run():
        for query in jobs.start_entities(spark, landing, store, checkpoint, 1, True):
            query.awaitTermination()

    def rows(df):
        return sorted(repr(tuple(r)) for r in df.collect())

    run()
    assert rows(jobs.current_entities(spark, checkpoint)) == rows(entities_from_tagger_output(spark, odd))
    assert rows(store.read("temp_entities")) == rows(flatten_annotations(tagged))
    # More mentions of a message that is known already, made up for the test, after a restart.
    known = tagged.where("id is not null").first().id
    more = spark.createDataFrame([(known, ["Zed", None], [("entity", "PER"), ("entity", "LOC")])], schemas.NER_OUTPUT)
    more.write.mode("append").parquet(landing)
    run()
    expected = pivot_mentions(flatten_annotations(tagged.union(more)))
    assert rows(jobs.current_entities(spark, checkpoint)) == rows(expected)


def test_language_stream_resumes_with_one_row_per_id(spark, odd):
    from mailyard.plans.language import language_model_of_tables

    emails = conform(read_table(spark, odd, "emails"), schemas.EMAILS)
    first, second = emails.randomSplit([0.5, 0.5], seed=5)
    landing = fresh_folder(spark, "landing-test")
    first.repartition(2).write.parquet(landing)
    store = TableStore(spark, fresh_folder(spark, "store-test"))
    checkpoint = fresh_folder(spark, "checkpoint-test")
    model = language_model_of_tables(spark, odd)
    jobs.start_language(spark, landing, model, store, checkpoint, 1, available_now=True).awaitTermination()
    second.repartition(2).write.mode("append").parquet(landing)
    first.limit(3).write.mode("append").parquet(landing)
    jobs.start_language(spark, landing, model, store, checkpoint, 1, available_now=True).awaitTermination()
    ids = [r.id for r in store.read("language").collect()]
    assert len(ids) == len(set(ids)) == emails.count()
