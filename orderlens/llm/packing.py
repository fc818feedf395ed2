"""Packing documents into sequences of a fixed number of tokens, by minimum bin slack.

Each sequence takes the fullest combination that the remaining pieces allow: the longest
remaining piece, and the subset of other lengths whose sum comes closest to the free
room, found by dynamic programming over the set of reachable sums, kept as bits.  Pieces
of one length are interchangeable, so the search runs over counts per length.  That table
has as many rows as a sequence has tokens, however many documents there are, and a
combination found once is used as often as the counts allow.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.session import new_output_dir
from orderlens.sources.sinks import materialize

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
SEPARATOR = (0).to_bytes(4, "little")
# Distinct words whose ids a worker remembers.
REMEMBERED_WORDS = 500_000
# New words that are encoded at once.
LINE_WORDS = 256
# Spark allows no more buckets in a table unless told otherwise.
MOST_BUCKETS = 100_000


class WordTokenizer:
    """Token ids as little-endian 32-bit integers.

    For byte-pair tokenizers that drop white space, lower-case, split off whole runs of letters,
    and never join two words or a word and its punctuation.  So each distinct word is encoded
    once.  Most words are letters, perhaps with punctuation after them: their letters go
    straight to the tokenizer's model in the form that its own first steps give them.  Other
    new words are encoded in long lines, with the tokenizer's first special token between
    them: what stands on either side of it is encoded apart.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._mark_id, mark = min(self._tokenizer.get_added_tokens_decoder().items())
        self._mark = mark.content
        self._forms = _letter_forms(self._tokenizer)
        self._plain = re.compile(f"([{''.join(map(chr, self._forms))}]+)([{re.escape(punctuation)}]*)")
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, bytes] = {"": b""}
        self._letters: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null counts as empty.

        Arrow splits the texts, finds the distinct words and lays their ids end to end, so
        only distinct words become Python objects.
        """
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        each = words.flatten().dictionary_encode()
        distinct = each.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(set(distinct).difference(self._known))
        coded = pa.array([self._known[word] for word in distinct], pa.large_binary()).take(each.indices)
        _, starts, data = coded.buffers()
        bounds = np.frombuffer(starts, np.int64)[np.asarray(words.offsets)].tolist()
        ids = data.to_pybytes() if data else b""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        return [ids[start:end] for start, end in zip(bounds, bounds[1:])]

    def _learn(self, new: set[str]) -> None:
        others = []
        for word in new:
            plain = self._plain.fullmatch(word)
            if plain is None:
                others.append(word)
                continue
            letters, after = plain.groups()
            ids = self._ids_of_letters(letters.lower() if letters.isascii() else letters.translate(self._forms))
            if after and after not in self._known:
                self._known[after] = self._ids(after).tobytes()
            self._known[word] = ids + self._known[after]
        self._learn_in_lines(others)

    def _ids_of_letters(self, form: str) -> bytes:
        ids = self._letters.get(form)
        if ids is None:
            tokens = [token.id for token in self._model.tokenize(form)]
            ids = self._letters[form] = struct.pack(f"<{len(tokens)}I", *tokens)
        return ids

    def _learn_in_lines(self, new: list[str]) -> None:
        together = []
        for word in new:
            if self._mark in word:
                self._known[word] = self._ids(word).tobytes()
            else:
                together.append(word)
        for at in range(0, len(together), LINE_WORDS):
            line = together[at : at + LINE_WORDS]
            ids = self._ids(self._mark.join(line))
            coded, start = ids.tobytes(), 0
            for word, end in zip(line, [*(4 * np.flatnonzero(ids == self._mark_id)).tolist(), len(coded)]):
                self._known[word] = coded[start:end]
                start = end + 4

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


def _letter_forms(tokenizer: Tokenizer) -> dict[int, str]:
    """What the model gets to see of each Latin, Greek and Cyrillic letter, for ``str.translate``.

    None of these changes beside another, and those that become anything but one letter are
    left out.
    """
    forms = {}
    for letter in filter(str.isalpha, map(chr, range(0x530))):
        normal = tokenizer.normalizer.normalize_str(letter)
        if len(normal) == 1 and normal.isalpha():
            [(forms[ord(letter)], _)] = tokenizer.pre_tokenizer.pre_tokenize_str(normal)
    return forms


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker, with the words it remembers."""
    return WordTokenizer(definition)


def tokenize_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids, task, place``.

    A document is its tokens and one closing 0; null text counts as empty, so it is that 0
    alone.  Only documents longer than a sequence are cut.  ``definition`` is the
    tokenizer's JSON text.  ``ids`` are little-endian 32-bit integers.  ``place`` counts the
    earlier pieces of that length that the same ``task`` made.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(shared.value)
        step = 4 * capacity
        task, made = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                coded = tokenizer.encode(part.column(1))
                rows = [
                    (doc, number, number * capacity, ids[i : i + step])
                    for doc, text in zip(part.column(0).to_pylist(), coded)
                    for ids in [text + SEPARATOR]
                    for number, i in enumerate(range(0, len(ids), step))
                ]
                doc, number, start, ids = zip(*rows)
                lengths, places = [len(x) // 4 for x in ids], []
                for length in lengths:
                    places.append(made[length])
                    made[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc, pa.int64()),
                        pa.array(number, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([task] * len(ids), pa.int32()),
                        pa.array(places, pa.int64()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids", "task", "place"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary, task int, place long"
    )


def fullest_combination(counts: dict[int, int], capacity: int) -> list[int]:
    """The longest length and those others whose sum leaves the least room, longest first.

    ``reached[k]`` has bit s set if the lengths tried so far can sum to s; walking back
    through it recovers the lengths.  The search ends early when the room is filled.
    """
    longest = max(counts)
    room = capacity - longest
    everything = (1 << (room + 1)) - 1
    reached, items = [1], []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        copies, step = min(counts[length] - (length == longest), room // length), 1
        while copies > 0:
            step = min(step, copies)
            reached.append((reached[-1] | reached[-1] << (length * step)) & everything)
            items.append((length, step))
            copies, step = copies - step, step * 2
        if reached[-1] >> room & 1:
            break
    left, chosen = reached[-1].bit_length() - 1, [longest]
    for k in range(len(items), 0, -1):
        length, step = items[k - 1]
        if not reached[k - 1] >> left & 1:
            chosen += [length] * step
            left -= length * step
    return chosen


def packing_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Which ranks of each length go where.

    One row per combination and length in it: pieces of that ``length`` with ranks from
    ``first_rank`` on fill sequences from ``first_sequence`` on, ``copies`` to a sequence,
    the first of them at ``offset``.
    """
    counts, used, sequence, rows = dict(counts), dict.fromkeys(counts, 0), 0, []
    while counts:
        chosen = fullest_combination(counts, capacity)
        need = {length: chosen.count(length) for length in dict.fromkeys(chosen)}
        times = min(counts[length] // copies for length, copies in need.items())
        offset = 0
        for length, copies in need.items():
            rows.append((length, used[length], sequence, copies, offset))
            used[length] += times * copies
            offset += length * copies
            counts[length] -= times * copies
            if not counts[length]:
                del counts[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first_rank", "first_sequence", "copies", "offset"])


def store_by_task(spark: SparkSession, pieces: DataFrame, tasks: int) -> DataFrame:
    """Write pieces once and read them back in buckets of ``task``.

    Every task writes what it made itself, so this takes no shuffle, and later joins and sums
    by task leave the ids where they are.  Spark would shuffle a table of fewer buckets than
    shuffle partitions all the same, so there are at least as many.  The table's name only
    tells Spark of the buckets; it is given up at once, and the files stay.
    """
    buckets = min(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), MOST_BUCKETS)
    name = f"pieces_{uuid.uuid4().hex}"
    writer = pieces.write.bucketBy(buckets, "task")
    writer.option("path", new_output_dir(spark, "pieces")).format("parquet").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def place_pieces(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Replace ``task`` and ``place`` of pieces by their ``sequence_id`` and ``offset``.

    ``pieces`` is read twice and must be stored by task.  The number of pieces of a length
    in each task gives every task its first rank of that length.  These go to the pieces of
    the task, one row to a task, so pieces are neither sorted nor shuffled, and nothing that
    grows with the documents is broadcast.  Repeated rows are pieces of their own.
    """
    made = materialize(spark, pieces.groupBy("length", "task").count(), "piece_counts")
    counted = {row["length"]: row["count"] for row in made.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    plan = packing_plan(counted, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = F.struct("length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")).alias("_first")
    firsts = made.select("task", first).groupBy("task").agg(F.map_from_entries(F.collect_list("_first")).alias("_firsts"))
    # Exploding one element settles the rank in the join, so that Python gets no row with its task's map.
    rank = F.explode(F.array(F.col("_firsts")[F.col("length")] + F.col("place")))
    ranked = pieces.join(firsts.hint("shuffle_hash"), "task").select(*pieces.columns, rank.alias("_rank"))
    plan = plan.sort_values(["length", "first_rank"])
    shared = spark.sparkContext.broadcast({name: plan[name].to_numpy("int64") for name in plan})

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows, length, rank = shared.value, length.to_numpy(), rank.to_numpy()
        # Length and rank in one number, so that one search finds the rows of all pieces.
        at = np.searchsorted((rows["length"] << 44) + rows["first_rank"], (length << 44) + rank, side="right") - 1
        within, copies = rank - rows["first_rank"][at], rows["copies"][at]
        return pd.DataFrame(
            {"sequence_id": rows["first_sequence"][at] + within // copies, "offset": rows["offset"][at] + within % copies * length}
        )

    return ranked.withColumn("_slot", slot("length", "_rank")).select(
        *[name for name in pieces.columns if name not in ("task", "place")], "_slot.sequence_id", "_slot.offset"
    )


def pack_documents(spark: SparkSession, docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence.

    A sequence is the ``ids`` of its pieces in the order of ``offset``.
    """
    pieces = store_by_task(spark, tokenize_pieces(docs, definition, capacity), docs.rdd.getNumPartitions())
    return place_pieces(spark, pieces, capacity)
