"""Token ids in flat binary files that a trainer can map into memory.

A folder holds one file per range of ``doc_id``, in ascending order:

    ids      unsigned little-endian integers, 16 or 32 bits; every document
             ends with the end id
    index    per document its ``doc_id`` and the position after its last id,
             both signed 64 bits
    closing  the file's number and its number of documents, 64 bits each,
             then the end id once more, as wide as the ids

Spark's text writer writes the files: the end id stands at the end of each row
it gets, so it serves as the line separator.  Files therefore reach any store
that Spark can write to, and a task that is run again leaves no half of a file.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmart.llm.storage import new_folder, run_freeing_shuffles, stored

INDEX = np.dtype([("doc_id", "<i8"), ("end", "<i8")])
CLOSING = np.dtype([("number", "<i8"), ("documents", "<i8")])
#: Bytes of text in a file: memory for reading one back grows with it, and Spark reads none of 2 GB.
FILE_BYTES = 256 << 20
#: Bytes of text that are encoded at a time: the more, the fewer words are looked up again.
ENCODED_BYTES = 8 << 20
#: Stands for a NULL ``doc_id`` in the index.
NO_ID = np.iinfo(np.int64).min
#: Bytes of letters and of characters beyond ASCII; the others are ASCII signs and digits.
LETTERS = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
#: Letters that normalise to a letter and a mark.
MARKED = frozenset(c for c in map(chr, range(0x80, 1 << 16)) if c.isalpha() and not unicodedata.normalize("NFC", c).lower().isalpha())
_SIGN, _OTHER = r"[\x00-/:-@\[-`{-\x7f]", rf"(?:[^\w\x00-\x7f]|[{''.join(sorted(MARKED))}])"
#: An ASCII sign next to a sign or mark beyond ASCII: tokenizers keep such runs together.
RUN = re.compile(f"{_SIGN}{_OTHER}|{_OTHER}{_SIGN}")


class Encoder:
    """Encodes texts to packed ids with a tokenizer file.

    Where the tokenizer drops white space, a text's ids are those of its words
    in a row.  Each distinct word of a call is then looked at once, cut into
    letters and signs, and only those that are new go through the tokenizer.
    """

    #: About how many bytes remembered strings may take, also while they are looked up.
    ROOM, ENTRY = 160 << 20, 100

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: An apostrophe or a special token may join letters and other characters.
        self.joins = "|".join(["'", *map(re.escape, special)])
        ids = [self.tokenizer.encode(letter, add_special_tokens=False).ids for letter in "Aa"]
        self.folds_case = ids[0] == ids[1]
        self.by_word = self.ends_word.any() and not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        #: Words or pieces of words, and the packed ids of each.
        self.words, self.pieces = pa.array([], pa.string()), pa.array([], pa.large_binary())
        self.used = 0

    def _packed(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _encoded(self, words: list[str]) -> list[bytes]:
        """The ids of each word; those of letters alone are encoded many at a time."""
        letters = [w for w in words if w.isalpha()]
        groups = [letters[start : start + 1000] for start in range(0, len(letters), 1000)]
        ids = {}
        for group, packed in zip(groups, self._packed([" ".join(group) for group in groups])):
            ends = (np.flatnonzero(self.ends_word[np.frombuffer(packed, self.dtype)]) + 1) * self.dtype.itemsize
            if len(ends) == len(group):
                ends = ends.tolist()
                ids.update(zip(group, map(packed.__getitem__, map(slice, [0, *ends], ends))))
        rest = [w for w in words if w not in ids]
        ids.update(zip(rest, self._packed(rest)))
        return list(map(ids.__getitem__, words))

    def _remembered(self, words: pa.Array) -> np.ndarray:
        """Remembers all of these distinct words, and says where; others are forgotten if there is no room."""
        size = lambda some: len(some) * self.ENTRY + 3 * (pc.sum(pc.binary_length(some)).as_py() or 0)
        places = pc.index_in(words, self.words)
        if self.used + size(new := words.filter(places.is_null())) > self.ROOM:
            self._forget()
            places, new = pc.index_in(words, self.words), words
        missing = places.is_null().to_numpy(zero_copy_only=False)
        places = places.fill_null(0).to_numpy().copy()
        places[missing] = len(self.words) + np.arange(len(new))
        self.used += size(new)
        self.words = pa.concat_arrays([self.words, new])
        self.pieces = pa.concat_arrays([self.pieces, pa.array(self._encoded(new.to_pylist()), pa.large_binary())])
        return places

    def _cut(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pieces that have the ids of the words in a row, and the place of each word's first piece."""
        _, offsets, content = words.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(words) + 1)
        content = np.frombuffer(content or b"", np.uint8, offsets[-1])
        sizes = np.diff(offsets)
        beyond_ascii = np.diff(np.concatenate([[0], np.cumsum(content > 127)])[offsets]) > 0
        whole = pc.match_substring_regex(words, self.joins, ignore_case=True).to_numpy(zero_copy_only=False).copy()
        others = np.flatnonzero(beyond_ascii & ~whole)
        whole[others] = [RUN.search(w) is not None for w in words.take(pa.array(others)).to_pylist()]
        letter = LETTERS[content]
        starts = np.zeros(len(content), bool)
        starts[1:] = (letter[1:] != letter[:-1]) & ~np.repeat(whole, sizes)[1:]
        starts[offsets[:-1][sizes > 0]] = True
        starts = np.flatnonzero(starts)
        if self.folds_case:
            # Capitals beyond ASCII, or with marks, may differ from small letters.
            capital = (content >= 65) & (content <= 90) & ~np.repeat(whole | beyond_ascii, sizes)
            content = content + 32 * capital.astype(np.uint8)
        ends = np.append(starts, len(content)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(content))
        return pieces, np.searchsorted(starts, offsets)

    def __call__(self, texts: list[str] | pa.Array) -> list[bytes]:
        texts = pa.array(texts, pa.string())
        if not self.by_word:
            return self._packed(texts.to_pylist())
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        pieces, firsts = self._cut(words.dictionary)
        pieces = pieces.dictionary_encode()
        places = self._remembered(pieces.dictionary)[pieces.indices.to_numpy()]
        _, offsets, content = self.pieces.take(pa.array(places)).buffers()
        offsets = np.frombuffer(offsets, np.int64)[firsts]
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words.dictionary), [None, pa.py_buffer(offsets), content])
        _, offsets, content = ids.take(words.indices).buffers()
        ends = np.frombuffer(offsets, np.int64)[np.cumsum(split.value_lengths().to_numpy())].tolist()
        return [content[a:b].to_pybytes() for a, b in zip([0, *ends], ends)]


@cache
def kept_encoder(path: str) -> Encoder:
    """One encoder per Python process, which keeps it from task to task."""
    return Encoder(path)


def _in_order(documents: DataFrame, mixed: bool) -> DataFrame:
    """``doc_id`` and ``text``, each partition sorted and before the next, and small enough for one file."""
    number = F.monotonically_increasing_id() if mixed else F.lit(0)
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text", number).alias("tie"))
    columns = ["tie"] if mixed else ["doc_id", "tie"]
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = -(-size // FILE_BYTES)
    # Spark's own number of partitions will do unless they would be too large.
    more = [files] if files > int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return rows.repartitionByRange(*more, *columns).sortWithinPartitions(*columns).select("doc_id", "text")


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1, mixed: bool = False, keep: bool = True) -> None:
    """Writes the ids of every text to ``folder``, which must not exist yet.

    ``tokenizer_path`` is a file of the tokenizers library that every executor
    can read.  NULL texts count as empty: they hold the end id alone.  Rows with
    a NULL ``doc_id`` come first; rows with equal ``doc_id`` all stay, in the
    order of a hash of their text.

    With ``mixed``, documents stand in random order instead, so that a trainer does not
    meet copies of one in a row.  The same stored input gives the same order.

    With ``keep``, Python processes remember words from task to task, within the room of an encoder, until
    files are read back.  Without, encoding takes longer but leaves that memory to other jobs.
    """
    width = np.dtype("<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4")
    end = np.array([end_id], width).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda value: pa.RecordBatch.from_arrays([pa.array([value], pa.binary())], names=["value"])
        ids, ends, total = [], [], 0
        to_ids = (kept_encoder if keep else Encoder)(tokenizer_path)
        for batch in batches:
            numbers, texts = batch.column("doc_id").to_pylist(), batch.column("text").fill_null("")
            part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // ENCODED_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
            for start, stop in zip(cuts, cuts[1:]):
                packed = to_ids(texts.slice(start, stop - start))
                if packed:
                    yield row(end.join(packed))
                    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // width.itemsize + 1
                    ends.append(total + np.cumsum(lengths))
                    total = int(ends[-1][-1])
            ids.append(np.array([NO_ID if n is None else n for n in numbers], np.int64))
        if total:
            index = np.empty(sum(map(len, ids)), INDEX)
            index["doc_id"], index["end"] = np.concatenate(ids), np.concatenate(ends)
            closing = np.array([(TaskContext.get().partitionId(), len(index))], CLOSING)
            yield row(index.tobytes() + closing.tobytes())

    rows = _in_order(documents, mixed).mapInArrow(encode, "value binary").select(F.col("value").cast("string").alias("value"))
    writer = rows.write.option("encoding", "ISO-8859-1").option("lineSep", end.decode("latin-1"))
    run_freeing_shuffles(documents.sparkSession, lambda: writer.text(folder))


def parse(content, width: np.dtype) -> tuple[int, np.ndarray, np.ndarray]:
    """A file's number, its ids and its index; ``content`` is any buffer, such as a memory map."""
    width = np.dtype(width)
    closing_at = len(content) - width.itemsize - CLOSING.itemsize
    number, n = np.frombuffer(content, CLOSING, 1, closing_at)[0].tolist()
    # The index and the closing part are one row of the writer.
    index_at = closing_at - n * INDEX.itemsize
    return number, np.frombuffer(content, width, index_at // width.itemsize), np.frombuffer(content, INDEX, n, index_at)


def map_token_file(path: str, width: str = "<u2") -> tuple[np.ndarray, np.ndarray]:
    """The ids and the index of a local file, mapped into memory rather than read."""
    _, ids, index = parse(np.memmap(path, np.uint8, "r"), np.dtype(width))
    return ids, index


def read_token_files(spark: SparkSession, folder: str, width: str = "<u2") -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files.

    ``start`` counts the ids of all documents before it, in all files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # This process may have written files before; it needs the memory now.
        kept_encoder.cache_clear()
        for batch in batches:
            for content in batch.column("content"):
                number, ids, index = parse(content.as_buffer(), np.dtype(width))
                ends = index["end"]
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                numbers = index["doc_id"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(index), number)),
                        pa.array(numbers, mask=numbers == NO_ID),
                        pa.array(starts),
                        pa.array(ends - starts),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["number", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    rows = stored(
        files.mapInArrow(read, "number long, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-index"
    )
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        rows.groupBy("number")
        .agg(F.sum("n_tokens").alias("total"))
        .select("number", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    )
    return rows.join(bases, "number").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_files(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    folder: str | None = None,
    mixed: bool = False,
    keep: bool = True,
) -> DataFrame:
    """Writes the token files of ``documents`` and reads them back; see ``read_token_files``.

    Without ``folder`` they go to a new one in the session's shared checkpoint
    folder.  An empty table gives an empty folder and no rows.
    """
    spark = documents.sparkSession
    folder = folder or new_folder(spark, "tokens")
    write_token_files(documents, folder, tokenizer_path, end_id, mixed, keep)
    return read_token_files(spark, folder, Encoder(tokenizer_path).dtype.str)
