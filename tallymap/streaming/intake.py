"""Streaming ingestion. Each query writes a stream to tables in ``folder`` and returns a summary of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap import storage
from tallymap.functions.numbers import sum_or_zero
from tallymap.ingest.records import VOTES
from tallymap.model import (
    LINEAGE_COLUMNS,
    PLACE_COLUMNS,
    PLACE_KEY,
    PLACE_SPELLING,
    VOTE_COLUMNS,
)
from tallymap.operators.joins import lookup_join
from tallymap.operators.scratch import materialize, materialize_with_metric, staged
from tallymap.sinks.tables import Table
from tallymap.sources.csv_files import file_report, is_usable
from tallymap.star.dimension import first_listings
from tallymap.star.linking import place_index, smaller_spelling_set, with_place_key
from tallymap.star.spellings import MatchKeys
from tallymap.streaming.runtime import (
    FileStreamSource,
    Pace,
    append_batch,
    has_batch,
    run_from_checkpoint,
    run,
    writing_unsorted,
)


def append_fact(
    incoming_votes: DataFrame, places: DataFrame, folder: str, options: Pace = Pace()
) -> DataFrame:
    """Append linked rows to the fact table, quarantine unmatched rows, and return a summary per source file.

    The outputs are the ``table=votes`` and ``table=quarantine`` partitions of the Parquet sink ``loaded``, so Spark
    commits each batch to both atomically. Read them from the sink root, whose metadata log lists the committed files.
    """
    spark = incoming_votes.sparkSession
    sink_path = storage.uri(folder, "loaded")
    is_linked = F.isnotnull("place_id")
    votes = lookup_join(
        with_place_key(incoming_votes), place_index(places), PLACE_KEY, "left"
    ).drop(*PLACE_KEY)
    votes = votes.withColumn(
        "table", F.when(is_linked, "votes").otherwise("quarantine")
    )
    writer = (
        votes.writeStream.format("parquet")
        .partitionBy("table")
        .option("path", sink_path)
    )
    with writing_unsorted(spark, n_partitions=2):
        run_from_checkpoint(writer, folder, options, storage.exists(sink_path))
    return (
        spark.read.schema(votes.schema)
        .parquet(sink_path)
        .groupBy("source_file")
        .agg(
            F.count_if(is_linked).alias("fact_rows"),
            F.count_distinct("place_id").alias("n_places"),
            sum_or_zero(F.when(is_linked, F.col("votes"))).alias("fact_votes"),
            F.count_if(~is_linked).alias("quarantined_rows"),
            sum_or_zero(F.when(~is_linked, F.col("votes"))).alias("quarantined_votes"),
        )
    )


def places_table(spark: SparkSession, folder: str) -> Table:
    """Return the table that holds the first listing for each place key among those ingested so far."""
    return Table(spark, folder, "places")


def link_vote_and_place_streams(
    listed: DataFrame, incoming_votes: DataFrame, folder: str, options: Pace = Pace()
) -> DataFrame:
    """Join the independent place and vote streams, and return the status of every place key seen in either.

    Listings are written to ``places_table``. Vote rows are buffered in ``waiting`` until their key is listed, then
    appended to ``votes``. ``waiting`` is written last, so a replayed batch sees the same state as the first attempt.
    Rows store the place key rather than an id, since a late listing could change the id assignment.
    """
    spark = incoming_votes.sparkSession
    places = places_table(spark, folder)
    fact_table = Table(spark, folder, "votes")
    pending_table = Table(spark, folder, "waiting")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        listing = F.when(
            F.col("is_listing"), F.struct(*LINEAGE_COLUMNS, *PLACE_COLUMNS)
        ).alias("listing")
        batch_places, n_listings = materialize_with_metric(
            batch.select(*PLACE_SPELLING, listing).distinct(), F.count("listing")
        )
        if n_listings or not places.exists():
            new_listings = with_place_key(
                batch_places.dropna(subset="listing").select("listing.*")
            )
            places.replace(
                first_listings(
                    new_listings.unionByName(places.read())
                    if places.exists()
                    else new_listings
                )
            )
        votes = batch.where(~F.col("is_listing")).select(*incoming_votes.columns)
        spellings = batch_places.where(F.isnull("listing")).drop("listing")
        # Pending rows can only match a new listing, so batches without one neither read nor rewrite them.
        should_retry_pending = n_listings > 0 and pending_table.exists()
        if should_retry_pending:
            votes = votes.unionByName(pending_table.read().select(*votes.columns))
            spellings = materialize(
                spellings.unionByName(
                    pending_table.read().select(*PLACE_SPELLING)
                ).distinct()
            )
        match_keys, (smaller_set, is_matched_set) = MatchKeys(
            spellings
        ), smaller_spelling_set(spellings, places.read())
        flagged_votes = lookup_join(
            votes,
            smaller_set.withColumn("is_rare", F.lit(True)),
            PLACE_SPELLING,
            "left",
            null_safe=True,
        )
        is_linked = F.isnotnull("is_rare") == is_matched_set
        linked_votes, unmatched_votes = (
            match_keys.add_to(flagged_votes.where(condition).drop("is_rare"))
            for condition in (is_linked, ~is_linked)
        )
        append_batch(
            fact_table,
            linked_votes.select(
                *LINEAGE_COLUMNS, *PLACE_KEY, *VOTE_COLUMNS, "counted_at"
            ),
            batch_id,
        )
        if should_retry_pending and not has_batch(pending_table, batch_id):
            pending_table.replace(unmatched_votes, batch_id=batch_id)
        append_batch(pending_table, unmatched_votes, batch_id)

    combined_stream = listed.withColumn("is_listing", F.lit(True)).unionByName(
        incoming_votes.withColumn("is_listing", F.lit(False)), allowMissingColumns=True
    )
    run(
        combined_stream,
        process_batch,
        [places, fact_table, pending_table],
        folder,
        options,
    )
    totals = (
        fact_table.read()
        .unionByName(pending_table.read(), allowMissingColumns=True)
        .groupBy(*PLACE_KEY)
        .agg(F.count("*").alias("vote_rows"), sum_or_zero("votes").alias("votes"))
    )
    status = (
        F.when(F.isnull("source_file"), "waiting")
        .when(F.isnull("vote_rows"), "unused")
        .otherwise("linked")
    )
    place_totals = places.read().join(totals, list(PLACE_KEY), "full")
    return place_totals.select(
        *PLACE_KEY,
        status.alias("status"),
        "place_name",
        "address",
        "vote_rows",
        "votes"
    ).fillna(0)


def ingest_vote_files(
    source: FileStreamSource, folder: str, options: Pace = Pace()
) -> DataFrame:
    """Append the records of incoming CSV files to ``vote_records``, and return the ``file_log`` table.

    Unreadable files are logged with the reason and do not fail the stream. Hidden files that the stream skips are
    found by a sweep that compares the folder with the log. They are recorded in ``claimed_files`` first, so an
    interrupted sweep is retried with the same files.
    """
    table_names = ("vote_records", "file_log", "claimed_files")
    vote_records, file_log, claimed_files = (
        Table(source.stream.sparkSession, folder, name) for name in table_names
    )

    def process_batch(
        batch: DataFrame, batch_id: int, counter_name: str = "batch_id"
    ) -> None:
        with staged(VOTES.scan(source.open_batch(batch))) as scan:
            append_batch(vote_records, VOTES.records(scan), batch_id, counter_name)
            counts = scan.groupBy("file_path").agg(
                F.count_if(is_usable()).alias("vote_rows"),
                (F.count_if(F.col("record_no") > 0) - F.count_if(is_usable())).alias(
                    "skipped_rows"
                ),
                sum_or_zero(F.when(is_usable(), F.col("votes"))).alias("votes"),
            )
            append_batch(
                file_log,
                file_report(scan).join(counts, "file_path"),
                batch_id,
                counter_name,
            )

    def ingest_hidden_files() -> None:
        sweep_id = claimed_files.noted("sweep") or 0
        if sweep_id and not has_batch(file_log, sweep_id, "sweep"):
            process_batch(claimed_files.read(), sweep_id, "sweep")
        unprocessed_files = (
            source.hidden().join(file_log.read(), "file_path", "left_anti")
            if file_log.exists()
            else source.hidden()
        )
        if not unprocessed_files.isEmpty():
            process_batch(
                claimed_files.replace(unprocessed_files, sweep=sweep_id + 1),
                sweep_id + 1,
                "sweep",
            )

    run(
        source.stream,
        process_batch,
        [vote_records, file_log],
        folder,
        options,
        ingest_hidden_files if source.hidden else None,
    )
    return file_log.read()
