"""Score documents with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

The model uses the Chinese restaurant franchise representation. Each context word has a restaurant whose customers are
the tokens that follow it, and a "dish" is the predicted word. Every table in a context restaurant is a customer in the
shared parent restaurant, whose base distribution is uniform. A token's probability is averaged over several Gibbs
samples of the seating arrangement.

All bigrams are counted without pruning, and the model is never collected on one machine. Bigrams are sharded by dish,
which co-locates each table with its customer in the parent; frequent dishes are further split by context. Shards are
resampled in parallel and synchronize their per-word counts between epochs of a few sweeps, as in approximate
distributed Gibbs sampling (Newman et al., 2009). Words are identified by a 63-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.arrays import group_sums, run_bounds, run_sums, splitmix64
from tallymap.llm.parcels import (
    FAN_OUT,
    PAYLOAD_SCHEMA,
    ShardRouter,
    pack,
    stable_argsort,
    unpack,
)
from tallymap.llm.seating import RestaurantParams
from tallymap.llm.staging import StagedTable
from tallymap.llm.words import Words, slice_batches
from tallymap.operators.joins import with_join_hint

# Additive smoothing constant for the baseline unigram model.
BASE_SMOOTHING = 0.1
# Losses (negative log probabilities) are quantized to this unit so that sums do not depend on aggregation order.
_LOSS_UNIT = 2.0**-32
# Marks the end of one text and the start of the next. Word hashes are negative; frequent words get codes from 0.
_BOUNDARY_TOKEN = -1
_SHARD_SCHEMA = (
    "shard int, pairs binary, words binary, seating binary, totals binary, "
    "n_tokens bigint, n_tables bigint, n_parent_tables double"
)
# Batch size limits, in bytes, for tokenizing text and for merging shuffled payloads.
_TEXT_BYTES = 10 * 2**20
_MERGED_BYTES = 16 * 2**20


@dataclass(frozen=True)
class PitmanYorConfig:
    """Model, sampler and sharding settings.

    Each epoch runs ``sweeps`` Gibbs sweeps. After ``burn_in`` epochs, one sample is retained per epoch until there are
    ``samples``. The ``short_codes`` most frequent words are encoded as small integers, which compress well; only that
    vocabulary is broadcast.
    """

    contexts: RestaurantParams = RestaurantParams(discount=0.8, strength=100.0)
    parent: RestaurantParams = RestaurantParams(discount=0.7, strength=100.0)
    burn_in: int = 2
    samples: int = 3
    sweeps: int = 3
    seed: int = 0
    shard_tokens: int = 2**20
    short_codes: int = 2**18
    fan_out: int = FAN_OUT


def score_documents(
    docs: DataFrame, is_training: Column, settings: PitmanYorConfig = PitmanYorConfig()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score the full ``text`` of every row.

    Tokens are the ASCII-lowercased words plus one boundary token. The result has ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, the log10 probabilities ``base_score`` (from a smoothed
    unigram model) and ``score``, and the ``perplexity`` derived from ``score``. Results are deterministic.

    A null or blank text has only the boundary token. All unseen words share one out-of-vocabulary outcome; without
    training data it is the only outcome and both scores are 0. Rows with the same ``doc_id``, including null, are
    aggregated as one document. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc_id"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
        "text",
    )
    model = _Franchise.plan(texts, settings)
    shards, parent_totals = model.sample(texts)
    scores = StagedTable(model.score(texts, shards.rows, parent_totals))
    shards.discard()
    return scores.rows.select(
        F.nullif("doc_id", F.lit(-(2**63))).alias("doc_id"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        (-F.col("base_loss") * _LOSS_UNIT).alias("base_score"),
        (-F.col("loss") * _LOSS_UNIT).alias("score"),
        F.pow(10, F.col("loss") * _LOSS_UNIT / F.col("n_tokens")).alias("perplexity"),
    )


class _Shard:
    """One shard's distinct bigrams and sampler state. Bigrams not seen in training have zero customers.

    ``dish`` and ``context`` index into the sorted ``words``. These arrays and ``customers`` never change and stay
    serialized in ``row``. Each retained sample adds its table counts to ``kept_tables`` and appends three per-word
    arrays to ``kept_totals``: parent customers, parent tables, and tables in the word's own context restaurant.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.row = row
        self.number = row["shard"][0].as_py()
        (self.dish, self.context, self.customers), [self.words] = unpack(
            row["pairs"]
        ), unpack(row["words"])
        self.tables, self.kept_tables = unpack(row["seating"])
        self.counts, self.parent_tables, *self.kept_totals = unpack(row["totals"])

    def stored(self, n_parent_tables: float) -> pa.Table:
        static_cols = [self.row[name] for name in ("shard", "pairs", "words")]
        packed = [pack([self.tables, self.kept_tables])], [
            pack([self.counts, self.parent_tables, *self.kept_totals])
        ]
        totals = self.row["n_tokens"], [self.tables.sum()], [n_parent_tables]
        return pa.table([*static_cols, *packed, *totals], self.row.schema.names)

    def by_word(self, word_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        return group_sums(word_idx, values, len(self.words))


@dataclass(frozen=True)
class _Franchise:
    """The Chinese restaurant franchise for one corpus: bigram sharding and the sampling and scoring jobs."""

    settings: PitmanYorConfig
    routes: ShardRouter
    frequent: Broadcast
    n_tokens: int
    train_tokens: int
    train_words: int

    @classmethod
    def plan(cls, texts: DataFrame, settings: PitmanYorConfig) -> "_Franchise":
        """Count words to size the model and find the skewed words whose bigrams need more than one shard."""
        router = ShardRouter(max(texts.rdd.getNumPartitions(), 1), settings.fan_out)
        counts = StagedTable(
            router.sum_by_key(
                texts.mapInArrow(partial(_count_words, router), PAYLOAD_SCHEMA),
                "word",
                "count",
                "trained",
            ),
            n_tokens=F.zeroifnull(F.sum("count")),
            train_tokens=F.zeroifnull(F.sum("trained")),
            train_words=F.count_if(F.col("trained") > 0),
        )
        top_words = (
            counts.rows.orderBy(F.desc("count"), "word")
            .limit(settings.short_codes)
            .toArrow()
        )
        counts.discard()
        n_splits = np.append(
            -(-4 * top_words["count"].to_numpy() // settings.shard_tokens), 1
        )
        frequent = texts.sparkSession.sparkContext.broadcast(
            (pd.Index(top_words["word"].to_numpy()), n_splits)
        )
        routes = ShardRouter(
            math.ceil(counts.measures["n_tokens"] / settings.shard_tokens),
            settings.fan_out,
        )
        return cls(settings, routes, frequent, **counts.measures)

    def sample(self, texts: DataFrame) -> tuple[StagedTable, list[tuple[int, int]]]:
        """Run the Gibbs sampler. Return the shards and the parent's customer and table counts per retained sample."""

        def stage_shards(df: DataFrame) -> StagedTable:
            tables = F.zeroifnull(F.round(F.sum("n_parent_tables")))
            return StagedTable(
                df, customers=F.zeroifnull(F.sum("n_tables")), tables=tables
            )

        def run_epoch(
            epoch_idx: int, df: DataFrame, customers: int, tables: int
        ) -> StagedTable:
            partials = routes.gather(
                routes.deliver(df.mapInArrow(self._report, PAYLOAD_SCHEMA))
            )
            totals = routes.deliver(
                partials.applyInArrow(lambda group: self._add_up(group), PAYLOAD_SCHEMA)
            )
            return stage_shards(
                routes.gather(df)
                .cogroup(routes.gather(totals))
                .applyInArrow(
                    lambda row, group: self._reseat(
                        row, group, epoch_idx, customers, tables
                    ),
                    _SHARD_SCHEMA,
                )
            )

        routes = self.routes
        bigrams = routes.deliver(texts.mapInArrow(self._count_pairs, PAYLOAD_SCHEMA))
        shards = stage_shards(
            routes.gather(bigrams).applyInArrow(_initialize_seating, _SHARD_SCHEMA)
        )
        parent_totals, n_tables = [], self.train_words
        for epoch in range(self.settings.burn_in + self.settings.samples):
            prev_shards = shards
            n_customers = shards.measures["customers"]
            shards = run_epoch(epoch, prev_shards.rows, n_customers, n_tables)
            prev_shards.discard()
            n_tables = shards.measures["tables"]
            parent_totals.append((n_customers, n_tables))
        return shards, parent_totals[self.settings.burn_in :]

    def score(
        self, texts: DataFrame, shards: DataFrame, parent_totals: list[tuple[int, int]]
    ) -> DataFrame:
        """Score each token against its shard and sum losses by document. Hot shards are replicated to reduce skew."""

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "parcel"):
                is_shard = batch["pairs"].is_valid().to_numpy(zero_copy_only=False)
                for start, stop in pairwise(run_bounds(is_shard)):
                    if is_shard[start]:
                        loss_lookup = self._answers(
                            _Shard(batch[stop - 1 : stop]), parent_totals
                        )
                    else:
                        doc_sums = loss_lookup.by_document(
                            *unpack(batch["parcel"][start:stop])[1:]
                        )
                        yield self.routes.send_by_key(*doc_sums)

        n_replicas = F.ceil(F.col("n_tokens") / (4 * self.settings.shard_tokens))
        replicas = shards.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        skewed = with_join_hint(
            shards.where(n_replicas > 1).select("shard", n_replicas.alias("n_copies"))
        )
        tokens = self.routes.deliver(
            texts.mapInArrow(self._send_tokens, PAYLOAD_SCHEMA)
        ).join(skewed, "shard", "left")
        tokens = tokens.select(
            "shard",
            "parcel",
            F.zeroifnull(F.crc32("parcel") % F.col("n_copies")).alias("copy"),
        )
        combined = replicas.unionByName(tokens, allowMissingColumns=True)
        combined = combined.repartitionById(
            self.routes.n_tasks, F.expr("int(shard + copy)")
        )
        sorted_df = combined.sortWithinPartitions(
            "shard", "copy", F.col("pairs").isNull()
        )
        sum_cols = "n_tokens", "n_known", "base_loss", "loss"
        return self.routes.sum_by_key(
            sorted_df.mapInArrow(score_partition, PAYLOAD_SCHEMA), "doc_id", *sum_cols
        )

    def _locate(
        self, words: np.ndarray, context: np.ndarray, dish: np.ndarray
    ) -> list[np.ndarray]:
        """Return the shard, context code and dish code of each bigram, given as indices into ``words``."""
        frequent, n_splits = self.frequent.value
        rank = frequent.get_indexer(words)
        codes = np.where(rank >= 0, rank, words)
        hashes = (splitmix64(codes) >> 2).view(np.int64)
        shard = (hashes % self.routes.n_shards)[dish]
        n_splits = n_splits[rank]
        skewed = np.flatnonzero((n_splits > 1)[dish])
        shard[skewed] = (
            shard[skewed] + hashes[context[skewed]] % n_splits[dish[skewed]]
        ) % self.routes.n_shards
        return [shard, codes[context], codes[dish]]

    def _count_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=_TEXT_BYTES):
            words, tokens, is_training = _tokenize_batch(batch, "is_training")
            keys = np.sort(tokens << 32 | np.roll(tokens, 1) << 1 | is_training)
            bounds = run_bounds(keys >> 1)
            bigrams = keys[bounds[:-1]]
            customers = run_sums(keys & 1, bounds)
            assignments = self._locate(
                words, (bigrams & 0xFFFFFFFF) >> 1, bigrams >> 32
            )
            yield self.routes.send([*assignments, customers, np.diff(bounds)])

    def _send_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=_TEXT_BYTES):
            words, tokens, doc_ids = _tokenize_batch(batch, "doc_id")
            yield self.routes.send(
                [*self._locate(words, np.roll(tokens, 1), tokens), doc_ids]
            )

    def _report(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each shard's partial counts per word: training tokens, tables as a dish and tables as a context."""
        for batch in batches:
            for i in range(batch.num_rows):
                shard = _Shard(batch[i : i + 1])
                reducer = self.routes.shard_of(shard.words)
                counts = (
                    (shard.dish, shard.customers),
                    (shard.dish, shard.tables),
                    (shard.context, shard.tables),
                )
                source = np.full(len(reducer), shard.number)
                yield self.routes.send(
                    [reducer, source, shard.words, *(shard.by_word(*x) for x in counts)]
                )

    def _add_up(self, partials: pa.Table) -> pa.Table:
        """Send global per-word totals back to each source shard. Words are omitted, as record order identifies them."""
        reducer, source, words, *counts = unpack(partials["parcel"])
        word_idx, distinct_words = pd.factorize(words)
        totals = (
            group_sums(word_idx, values, len(distinct_words))[word_idx]
            for values in counts
        )
        return pa.table(self.routes.send([source, reducer, *totals]))

    def _reseat(
        self,
        row: pa.Table,
        totals: pa.Table,
        epoch: int,
        n_customers: int,
        n_tables: int,
    ) -> pa.Table:
        """Run one epoch on a shard. The starting state is used as the sample because it matches ``totals``."""
        settings = self.settings
        shard = _Shard(row)
        records = unpack(totals["parcel"])
        record_idx = np.empty(len(shard.words), np.int64)
        record_idx[stable_argsort(self.routes.shard_of(shard.words))] = stable_argsort(
            records[1]
        )
        shard.counts, dish_tables, context_tables = records[2:].take(record_idx, axis=1)
        local_fraction = shard.by_word(shard.dish, shard.tables) / np.maximum(
            dish_tables, 1
        )
        dish_tables = np.where(
            np.bincount(shard.dish, minlength=len(dish_tables)), dish_tables, 0
        )
        uniform = 1 / (self.train_words + 1)

        def derive_seeds(sweep: int) -> np.ndarray:
            return shard.words ^ hash((settings.seed, epoch, sweep))

        def resample_parent(sweep: int, tables: np.ndarray) -> np.ndarray:
            tables = np.minimum(np.maximum(tables, 1), dish_tables)
            return settings.parent.reseat(
                dish_tables, tables, n_tables, uniform, 0, derive_seeds(sweep)
            )

        # Shards that share a dish have identical counts and seeds here, so they draw the same value.
        parent_tables = shard.parent_tables = resample_parent(0, shard.parent_tables)
        if epoch >= settings.burn_in:
            shard.kept_tables = shard.kept_tables + shard.tables
            shard.kept_totals += [dish_tables, parent_tables, context_tables]

        active = np.flatnonzero(shard.customers > 1)
        dish = shard.dish[active]
        context = shard.context[active]
        customers = shard.customers[active]
        context_seeds = splitmix64(shard.words[context]).view(np.int64)
        gain = 1 / (settings.parent.strength + n_customers)
        is_last_epoch = epoch == settings.burn_in + settings.samples - 1
        for sweep in range(0 if is_last_epoch else settings.sweeps):
            if sweep:
                parent_tables = resample_parent(sweep, parent_tables)
            p_parent = settings.parent.predict(
                dish_tables[dish], parent_tables[dish], n_customers, n_tables, uniform
            )
            tables, bigram_seeds = (
                shard.tables[active],
                derive_seeds(sweep)[dish] ^ context_seeds,
            )
            sampled = settings.contexts.reseat(
                customers, tables, context_tables[context], p_parent, gain, bigram_seeds
            )
            shard.tables[active] = sampled
            dish_tables = dish_tables + shard.by_word(dish, sampled - tables)
            context_tables = context_tables + shard.by_word(context, sampled - tables)
        return shard.stored(local_fraction @ shard.parent_tables)

    def _answers(
        self, shard: _Shard, parent_totals: list[tuple[int, int]]
    ) -> "_Answers":
        """Build a shard's loss lookup from bigram probabilities averaged over the samples.

        A bigram's probability is linear in its own table count, so the mean table count is sufficient.
        """
        probability = 0
        mean_tables = shard.kept_tables / len(parent_totals)
        samples = np.reshape(shard.kept_totals, (len(parent_totals), 3, -1))
        for (dish_tables, parent_tables, context_tables), totals in zip(
            samples, parent_totals
        ):
            p_parent = self.settings.parent.predict(
                dish_tables, parent_tables, *totals, 1 / (self.train_words + 1)
            )
            probability += self.settings.contexts.predict(
                shard.customers,
                mean_tables,
                shard.counts[shard.context],
                context_tables[shard.context],
                p_parent[shard.dish],
            )
        p_base = (shard.counts + BASE_SMOOTHING) / (
            self.train_tokens + BASE_SMOOTHING * (self.train_words + 1)
        )
        bigrams = pd.Index(shard.dish * len(shard.words) + shard.context)
        losses = _quantized_log_loss(probability / len(parent_totals))
        return _Answers(
            pd.Index(shard.words),
            shard.counts > 0,
            _quantized_log_loss(p_base),
            bigrams,
            losses,
        )


@dataclass(frozen=True)
class _Answers:
    """Lookup tables of precomputed unigram and bigram losses for one shard."""

    words: pd.Index
    is_known: np.ndarray
    base_losses: np.ndarray
    pairs: pd.Index
    losses: np.ndarray

    def by_document(
        self, context: np.ndarray, dish: np.ndarray, doc_ids: np.ndarray
    ) -> list[np.ndarray]:
        dish = self.words.get_indexer(dish)
        bigram_idx = self.pairs.get_indexer(
            dish * len(self.words) + self.words.get_indexer(context)
        )
        bounds = run_bounds(doc_ids)
        metrics = self.is_known[dish], self.base_losses[dish], self.losses[bigram_idx]
        return [
            doc_ids[bounds[:-1]],
            np.diff(bounds),
            *(run_sums(values, bounds) for values in metrics),
        ]


def _quantized_log_loss(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(probabilities) / _LOSS_UNIT).astype(np.int64)


def _tokenize_batch(
    batch: pa.RecordBatch, column: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's distinct word hashes, each token's index into them, and each token's ``column`` value."""
    tokenized = Words.of(pc.ascii_lower(batch["text"]))
    words = np.append(
        (tokenized.hashes() | np.uint64(2**63)).view(np.int64), _BOUNDARY_TOKEN
    )
    tokens = np.insert(tokenized.ids, tokenized.offsets[1:], len(words) - 1).astype(
        np.int64
    )
    return (
        words,
        tokens,
        np.repeat(
            batch[column].to_numpy(zero_copy_only=False), np.diff(tokenized.offsets) + 1
        ),
    )


def _count_words(
    routes: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=_TEXT_BYTES):
        words, tokens, is_training = _tokenize_batch(batch, "is_training")
        train_counts = np.bincount(tokens[is_training], minlength=len(words))
        yield routes.send_by_key(words, np.bincount(tokens), train_counts)


def _initialize_seating(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's bigram counts incrementally and initialize each table count to ``floor(sqrt(customers))``."""
    merged, n_tokens = np.empty((3, 0), np.int64), 0
    for batch in slice_batches(batches, "parcel", _MERGED_BYTES):
        records = unpack(batch["parcel"])
        merged = np.hstack([merged, records[1:4]])
        n_tokens = n_tokens + records[4].sum()
        word_idx, words = pd.factorize(merged[:2].ravel(), sort=True)
        keys = word_idx[merged.shape[1] :] << 32 | word_idx[: merged.shape[1]]
        order = np.argsort(keys)
        bounds = run_bounds(keys[order])
        dish, context = np.divmod(keys[order[bounds[:-1]]], 2**32)
        customers = run_sums(merged[2][order], bounds)
        merged = np.stack([words[context], words[dish], customers])
    tables = np.sqrt(customers).astype(np.int64)
    shard = {
        "shard": np.int32(records[0, 0]),
        "pairs": pack([dish, context, customers]),
        "words": pack([words]),
        "seating": pack([tables, np.zeros_like(tables)]),
        "totals": pack(np.zeros((2, len(words)), np.int64)),
        "n_tokens": n_tokens,
        "n_tables": tables.sum(),
        "n_parent_tables": 0.0,
    }
    yield pa.RecordBatch.from_pylist([shard])
