"""Token ids of a corpus as compressed files that can be decoded in parallel.

Documents are tokenized in ascending order of ``doc_id`` and grouped into
blocks of about a million ids. The files are Parquet, one row per block: the
documents in it with their lengths, where the block begins, and the ids coded
by ``range_coder`` with checkpoints and a checksum. The frequency table that
all blocks share lies beside them.

The tokenizer must treat white space as a mere separator. Then each distinct
word of a slice of the input is tokenized once, and a worker keeps the ids
of the first words it meets.
"""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from clickfold.llm import range_coder
from clickfold.llm.words import numbered_words, pack_numbers, text_slices, unpack_numbers
from clickfold.sources.storage import remove_scratch, save_scratch

BLOCK_IDS = 1_000_000
REMEMBERED_WORDS = 250_000
#: Bytes of text tokenized at once.
TEXT_BYTES = 2_000_000
TOGETHER = 200
#: ASCII punctuation but for the apostrophe, which can belong to a word.
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Anything that ends in a Latin letter (İ aside, whose lower case ends in a mark) and has no other ASCII characters than letters, then punctuation.
LETTERS_THEN_PUNCTUATION = (
    r"^(?P<letters>[A-Za-z\x{80}-\x{10FFFF}]*[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}])(?P<rest>[!-&(-/:-@\[-`{-~]*)$"
)
#: A reader takes in a whole row group of a Parquet file at once, and blocks are large.
ONE_BLOCK_A_GROUP = {"parquet.block.row.count.limit": "1"}
BLOCKS = "part int, first bigint, doc_ids array<bigint>, lengths array<int>, ids binary"
CODED = "part int, first bigint, doc_ids array<bigint>, lengths array<int>, count int, crc bigint, stream binary, places binary, states binary"


class _Encoder:
    """Tokenizes lists of words in few calls."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.divider = next((c for c in "§¤|~" if len(self.ids(c)) == 1), None)

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def together(self, words: list[str]) -> list[bytes]:
        """Ids of each word, told apart by a divider; one by one if a word has the divider's id itself."""
        if self.divider:
            divider = self.ids(self.divider)[0]
            ids = np.array(self.ids(f" {self.divider} ".join(words)), np.uint32)
            cuts = np.flatnonzero(ids == divider)
            if len(cuts) == len(words) - 1:
                data = ids.tobytes()
                return [data[4 * a + 4 : 4 * b] for a, b in itertools.pairwise([-1, *cuts.tolist(), len(ids)])]
        return [np.array(self.ids(word), np.uint32).tobytes() for word in words]


class WordTokenizer:
    """Ids of single words, as bytes of 32-bit numbers.

    Many words differ only in case or in the punctuation behind them. If the
    tokenizer ignores case and never joins letters with punctuation, such words
    are cut in two, and their letters go straight to the tokenizer's model.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = _Encoder(Tokenizer.from_file(path))
        self.letters = _Encoder(Tokenizer(self.whole.tokenizer.model))
        self.letters.tokenizer.pre_tokenizer = WhitespaceSplit()
        self.known: dict[str, bytes] = {}
        ids = self.whole.ids
        if ids("a b\n 1,\tc") != [i for word in ("a", "b", "1,", "c") for i in ids(word)]:
            raise ValueError("this tokenizer does not treat white space as a mere separator")
        self.cuts = all(
            ids(word + end) == self.letters.ids(word.lower()) + ids(end) for word in ("Word", "THESE", "xqzj") for end in (*PUNCTUATION, "...", "),")
        )

    def parts(self, words: pa.Array) -> tuple[list[str], np.ndarray]:
        """Distinct parts of the words, and the numbers of each word's two parts; the second may be empty."""
        found = pc.extract_regex(words, LETTERS_THEN_PUNCTUATION if self.cuts else "^(?P<letters>)(?P<rest>)$")
        letters, rest = pc.struct_field(found, "letters"), pc.struct_field(found, "rest")
        letters = pc.if_else(pc.string_is_ascii(letters), pc.ascii_lower(letters), letters)
        both = pa.concat_arrays([pc.coalesce(letters, words), pc.fill_null(rest, "")]).dictionary_encode()
        return both.dictionary.to_numpy(zero_copy_only=False).tolist(), both.indices.to_numpy().reshape(2, -1).T

    def __call__(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        plain = [self.cuts and words[i].isascii() and words[i].isalpha() and words[i].islower() for i in missing]
        for encoder, chosen in ((self.letters, plain), (self.whole, [not p for p in plain])):
            own = list(itertools.compress(missing, chosen))
            for places in itertools.batched(own, TOGETHER):
                for i, ids in zip(places, encoder.together([words[i] for i in places])):
                    found[i] = ids
                    if len(self.known) < REMEMBERED_WORDS:
                        self.known[words[i]] = ids
        return found


load_tokenizer = functools.cache(WordTokenizer)


def document_ids(texts: pa.Array, tokenizer: WordTokenizer, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, each closed with ``end_id``, and the number of each text's ids."""
    words = numbered_words(texts)
    parts, of_word = tokenizer.parts(words.vocabulary)
    table = tokenizer(parts)
    values, sizes = np.frombuffer(b"".join(table), np.uint32), np.fromiter(map(len, table), np.int64, len(table)) // 4
    codes = of_word[words.codes].ravel()
    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - lengths), lengths)
    offsets = np.concatenate([[0], ends])[2 * words.starts]
    return np.insert(values[at], offsets[1:], end_id), np.diff(offsets) + 1


def _blocks(batches, path: str, end_id: int):
    part, first = TaskContext.get().partitionId(), 0
    doc_ids, ids, lengths = [], [], []

    def block():
        nonlocal first
        count = np.concatenate(lengths)
        values = np.concatenate(ids)
        row = [[part], [first], [pa.concat_arrays(doc_ids)], [count.astype(np.int32)], [pack_numbers(values.astype("<u4"))]]
        first += len(values)
        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types)], names=[c.split()[0] for c in BLOCKS.split(", ")])

    for piece in text_slices(batches, size=TEXT_BYTES):
        values, counts = document_ids(piece.column("text"), load_tokenizer(path), end_id)
        doc_ids.append(piece.column("doc_id"))
        ids.append(values), lengths.append(counts)
        if sum(map(len, ids)) >= BLOCK_IDS:
            yield block()
            doc_ids, ids, lengths = [], [], []
    if ids:
        yield block()


def _counted(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            counts = np.bincount(unpack_numbers(ids.as_buffer(), "<u4"))
            total = np.pad(total, (0, max(0, len(counts) - len(total))))
            total[: len(counts)] += counts
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "count"])


def _coded(batches, frequency: np.ndarray):
    model = range_coder.model_of(frequency)
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            block = range_coder.encode(unpack_numbers(row.column("ids")[0].as_buffer(), "<u4"), model)
            types = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            coded = [pa.array([x], t) for x, t in zip(block, types)]
            yield pa.RecordBatch.from_arrays([*(row.column(c) for c in ("part", "first", "doc_ids", "lengths")), *coded], names=[c.split()[0] for c in CODED.split(", ")])


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Tokenize every whole text of ``documents`` and write the ids to ``path``, which must not exist yet.

    Each document is closed with ``end_id``; a null or empty text has only
    that. Documents lie in ascending order of ``doc_id``, those without one
    first and those that share one in order of their texts. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = ordered.mapInArrow(functools.partial(_blocks, path=tokenizer_path, end_id=end_id), BLOCKS)
    blocks, scratch = save_scratch(found, "token-blocks", **ONE_BLOCK_A_GROUP)
    # One row per id of the vocabulary, so the driver's share is bounded by the tokenizer.
    counted = blocks.select("ids").mapInArrow(_counted, "id bigint, count bigint").groupBy("id").agg(F.sum("count").alias("count")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["count"]
    frequency = range_coder.scaled_frequencies(counts)
    table = [(i, int(f)) for i, f in enumerate(frequency) if f]
    spark.createDataFrame(table, "id int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")
    coded = blocks.mapInArrow(functools.partial(_coded, frequency=frequency), CODED)
    coded.write.options(compression="uncompressed", **ONE_BLOCK_A_GROUP).parquet(f"{path}/blocks")
    remove_scratch(spark, scratch)


def _read(batches, frequency: np.ndarray):
    model = range_coder.model_of(frequency)
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            block = range_coder.Block(*(row[c].as_py() for c in ("count", "crc", "stream", "places", "states")))
            data = range_coder.decode(block, model).astype("<u4").tobytes()
            lengths = row["lengths"].values.to_numpy().astype(np.int64)
            ends = np.cumsum(lengths)
            for first in range(0, len(lengths), 2000):
                some = slice(first, first + 2000)
                ids = [data[4 * (e - n) : 4 * e] for e, n in zip(ends[some].tolist(), lengths[some].tolist())]
                start = pa.array(row["first"].as_py() + ends[some] - lengths[some])
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values[some], start, pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of the files at ``path``.

    ``start`` counts the ids of all documents before; ``ids`` are
    little-endian unsigned 32-bit numbers. Blocks are decoded in parallel and
    a block that does not match its checksum fails the job.
    """
    table = spark.read.parquet(f"{path}/frequencies").toPandas()
    frequency = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.uint32)
    frequency[table["id"]] = table["frequency"]
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written partition, not per document, so these travel to the blocks.
    sizes = blocks.groupBy("part").agg(F.sum("count").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begun = blocks.join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
    placed = begun.withColumn("first", F.col("first") + F.col("before")).drop("before", "part")
    return placed.mapInArrow(functools.partial(_read, frequency=frequency), "doc_id bigint, start bigint, ids binary")
