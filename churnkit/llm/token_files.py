"""Token files: documents as token ids in a given order, compressed by an entropy coder.

A file is a Parquet table with one row per segment of whole documents.  The row
holds the segment's frequency table, the documents' ids and lengths, and
independently coded blocks with checksums.  Any store that Spark reads can hold
it, and every segment, block and checkpoint can be decoded in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from churnkit.llm.entropy_coding import BLOCK, Block, Table, decode_block, encode_block, frequency_table, slots
from churnkit.llm.storage import new_folder, read_table
from churnkit.llm.words import chunks, texts_of

#: Tokens after which a segment is closed.
SEGMENT = 1 << 23
#: Words whose tokens a worker remembers.
REMEMBERED = 600_000
END = 1

_BLOCKS = pa.list_(pa.struct([("n", pa.int64()), ("lanes", pa.int32()), ("words", pa.binary()), ("states", pa.binary()),
                              ("offsets", pa.binary()), ("crc32", pa.int64())]))
_SCHEMA = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int64())),
                     ("lengths", pa.list_(pa.int64())), ("symbols", pa.binary()), ("freq", pa.binary()), ("blocks", _BLOCKS)])
_DDL = ("shard int, segment int, n_tokens long, ids array<long>, lengths array<long>, symbols binary, freq binary, "
        "blocks array<struct<n: long, lanes: int, words: binary, states: binary, offsets: binary, crc32: long>>")


_KIND = np.zeros(256, np.uint8)
_KIND[[*b"abcdefghijklmnopqrstuvwxyz0123456789"]] = 1
_KIND[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2


def _signs_apart(folded: bytes) -> bytes:
    """A space before each ASCII sign that follows a letter or digit, where the tokenizer splits anyway: "end." and "end" then share a word."""
    raw = np.frombuffer(folded, np.uint8)
    kind = _KIND[raw]
    return np.insert(raw, np.flatnonzero((kind[:-1] == 1) & (kind[1:] == 2)) + 1, 0x20).tobytes()


def _is_plain(word: str) -> bool:
    """Only lower-case Latin letters: nothing for the tokenizer to fold, compose or split."""
    return word.isalpha() and word == word.lower() and (word.isascii() or max(word) < "\u0250")


class _Numbers(dict):
    """Words numbered from 1 in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


def _gather(tokens: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The tokens of the words ``which``, of ``sizes`` tokens each, one after another."""
    own = sizes[which]
    shift = (np.cumsum(sizes) - sizes)[which] - np.cumsum(own) + own
    return tokens[np.repeat(shift, own) + np.arange(own.sum())]


class WordTokens:
    """Token ids of texts for a lower-casing tokenizer that drops white space and parts letters from signs, so that a word has the same tokens everywhere.

    A word is encoded when it is first seen.  Position 0 stands for the end of
    a document.
    """

    def __init__(self, definition: str, end: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = len(token.removesuffix("</w>"))
        self.known = _Numbers()
        self.tokens, self.sizes, self.uses = np.array([end], np.uint32), np.ones(1, np.int64), np.zeros(1, np.int64)

    def forget(self) -> None:
        """Keep only the words that were used again."""
        kept = np.flatnonzero(self.uses[1:] > 1) + 1
        kept = kept[:REMEMBERED // 2]
        words = list(self.known)
        self.known = _Numbers((words[k - 1], i) for i, k in enumerate(kept.tolist(), 1))
        kept = np.append(0, kept)
        self.tokens, self.sizes, self.uses = _gather(self.tokens, self.sizes, kept), self.sizes[kept], np.zeros(len(kept), np.int64)

    def learn(self, words: list[bytes]) -> None:
        """Encode new words, many in one text: the tokens' lengths in bytes tell where each word ends."""
        tokens, sizes = [], []
        texts = [w.decode() for w in words]
        plain = [_is_plain(w) for w in texts]
        order = [i for i, p in enumerate(plain) if p] + [i for i, p in enumerate(plain) if not p]
        words, texts, n_plain = [words[i] for i in order], [texts[i] for i in order], sum(plain)
        for first, last, tokenizer in ((0, n_plain, self.plain), (n_plain, len(words), self.tokenizer)):
            for at in range(first, last, 200):
                some = texts[at:min(at + 200, last)]
                ids = np.array(tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.int64)
                ends, after = np.cumsum([len(w) for w in words[at:at + len(some)]]), np.cumsum(self.bytes[ids])
                ends_at = np.searchsorted(after, ends)
                # Lower-casing or composing characters can change a word's length, and a word of one no-break space has no token: then each word is encoded by itself.
                if (tokenizer is self.plain or all(w.isascii() or is_normalized("NFC", w) and len(w.lower().encode()) == len(w.encode()) for w in some)) and len(ids) and after[-1] == ends[-1] and (after[ends_at] == ends).all():
                    tokens.append(ids.astype(np.uint32))
                    sizes.append(np.diff(ends_at, prepend=-1))
                else:
                    for w in some:
                        tokens.append(np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.uint32))
                        sizes.append(np.array([len(tokens[-1])]))
        size, place = np.concatenate(sizes), np.argsort(order)
        self.tokens, self.sizes = np.append(self.tokens, _gather(np.concatenate(tokens), size, place)), np.append(self.sizes, size[place])
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens, an end token after each text, and the number of tokens of each text."""
        words: list[bytes] = []
        ends = []
        # Folding merges words, but would turn other text into special tokens such as <|endoftext|>, and letters before
        # combining marks (bytes from CC on) into other characters.  UTF-8 never has the byte FF.
        as_is = [b"<|" in text or b"\xcc" in text for text in texts]
        folded = _signs_apart(b"\xff".join(b"" if kept else text.lower() for text, kept in zip(texts, as_is, strict=True))).split(b"\xff")
        for text, own, kept in zip(texts, folded, as_is, strict=True):
            words += (text if kept else own).split()
            ends.append(len(words))
        before = len(self.known)
        which = np.insert(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)), ends, 0)
        if len(self.known) > before:
            self.learn(list(islice(self.known, before, None)))
        self.uses += np.bincount(which, minlength=len(self.uses))
        after = np.cumsum(self.sizes[which])
        found = _gather(self.tokens, self.sizes, which), np.diff(after[np.array(ends) + np.arange(len(ends))], prepend=0)
        if len(self.known) > REMEMBERED:
            self.forget()
        return found


@lru_cache(maxsize=1)
def _word_tokens(definition: str, end: int) -> WordTokens:
    return WordTokens(definition, end)


def _segment(shard: int, number: int, ids: list[int], lengths: list[int], tokens: np.ndarray) -> pa.RecordBatch:
    table, blocks = frequency_table(tokens), []
    for at in range(0, len(tokens), BLOCK):
        b = encode_block(tokens[at:at + BLOCK], table)
        data = b.words.tobytes(), b.states.tobytes(), b.offsets.tobytes()
        blocks.append({"n": b.n, "lanes": b.lanes, "words": data[0], "states": data[1], "offsets": data[2], "crc32": zlib.crc32(b"".join(data))})
    row = [shard, number, len(tokens), ids, lengths, table.symbols.tobytes(), table.freq.astype(np.uint32).tobytes(), blocks]
    return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _SCHEMA, strict=True)], schema=_SCHEMA)


def write_tokens(docs: DataFrame, path: str, definition: str, end: int = END, id_col: str = "doc_id", text_col: str = "text",
                 place: Column | None = None) -> None:
    """Encode every whole text and write token files to ``path``, in ascending order of ``place``, by default the integer id.

    ``definition`` is the JSON text of a byte-level tokenizer that lower-cases,
    drops white space and parts letters and digits from signs.
    Each document ends with token ``end``; NULL and empty texts have only that
    one.  NULL places come first, and rows may repeat; those at one place are
    in the order of a hash of their text.  No rows give no segments.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, number = _word_tokens(definition, end), TaskContext.get().partitionId(), 0
        ids, lengths, tokens, size = [], [], [], 0
        for batch in batches:
            texts = texts_of(batch.column(1))
            for first, last in chunks(texts):
                own, counts = words.encode(texts[first:last])
                tokens.append(own)
                ids += batch.column(0).slice(first, last - first).to_pylist()
                lengths += counts.tolist()
                size += len(own)
                if size >= SEGMENT:
                    yield _segment(shard, number, ids, lengths, np.concatenate(tokens))
                    ids, lengths, tokens, size, number = [], [], [], 0, number + 1
        if ids:
            yield _segment(shard, number, ids, lengths, np.concatenate(tokens))

    ident, order = F.col(id_col).cast("long"), ["place", F.xxhash64("text")]
    (docs.select(ident.alias("id"), F.col(text_col).cast("string").alias("text"), (ident if place is None else place).alias("place"))
     .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, _DDL).write.parquet(path))


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            table = Table(np.frombuffer(row["symbols"], np.uint32), np.frombuffer(row["freq"], np.uint32).astype(np.uint64))
            lookup, tokens, at = slots(table), np.empty(row["n_tokens"], "<u4"), 0
            for b in row["blocks"]:
                if zlib.crc32(b["words"] + b["states"] + b["offsets"]) != b["crc32"]:
                    raise ValueError(f"shard {row['shard']}, segment {row['segment']}: a block is damaged")
                tokens[at:at + b["n"]] = decode_block(Block(b["n"], b["lanes"], np.frombuffer(b["words"], np.uint32), np.frombuffer(b["states"], np.uint64),
                                                            np.frombuffer(b["offsets"], np.int64)), table, lookup=lookup)
                at += b["n"]
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            for a in range(0, len(ends), 1000):
                n = len(ends[a:a + 1000])
                # The documents' tokens lie one after another: the column points at them and copies nothing.
                offsets = (4 * (np.append(starts[a], ends[a:a + n]) - starts[a])).astype(np.int32)
                own = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(tokens[starts[a]:ends[a + n - 1]])])
                yield pa.record_batch([pa.array([row["shard"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()),
                                       pa.array(row["ids"][a:a + n], pa.int64()), pa.array(starts[a:a + n]), pa.array(row["lengths"][a:a + n], pa.int64()),
                                       own],
                                      ["shard", "segment", "doc_id", "within", "n_tokens", "tokens"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of every document of the files at ``path``.

    ``start`` counts the tokens of all documents before it; ``tokens`` holds
    the ids as little-endian unsigned 32-bit integers.  A damaged block raises.
    """
    files = spark.read.schema(_DDL).parquet(path)
    before = Window.orderBy("shard", "segment").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per segment goes to the decoded documents, which thus stay where they are.
    places = F.broadcast(files.select("shard", "segment", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before")))
    return (files.mapInArrow(_decode, "shard int, segment int, doc_id long, within long, n_tokens long, tokens binary")
            .join(places, ["shard", "segment"])
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "tokens"))


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenize(docs: DataFrame, definition: str, place: Column | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder, by id or ``place``, and return each document's place and checksum from them."""
    path = new_folder(docs.sparkSession, "tokens")
    write_tokens(docs, path, definition, place=place)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in token files of the whole table."""
    return tokenize(read_table(spark, tables_dir, "documents"), tokenizer_definition("word_bpe_49k.json"))
