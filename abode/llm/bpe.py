"""Byte-pair encoding and decoding with a deterministic automaton.

The automaton's arcs are labelled with vocabulary tokens and its states say
which token was read last, so each path from the start spells a text in
exactly the way the merge list would cut it.  It is compiled by applying one
gadget per merge ``u v -> uv``, in merge order, to an automaton that at first
reads single characters:

* the state after ``uv`` gets the arcs of the state after ``v``;
* the state after ``u`` loses its arc ``v``;
* every state that still has an arc ``u`` gets an arc ``uv``.

Encoding follows the one path through the automaton that spells a pre-token;
decoding writes the labels of the arcs taken.
"""

from __future__ import annotations

import functools
import json
import pickle
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.llm.pretokens import PreTokenizer, spelled, tokenizer_spec

END = "</w>"
# Words whose ids a task remembers, and bytes of output per Arrow batch.
REMEMBERED = 600_000
BATCH_BYTES = 4 << 20


class MergeAutomaton:
    """Table-driven encoder for one vocabulary and merge list."""

    def __init__(self, spec: str):
        conf = json.loads(spec)
        model = conf["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != END:
            raise ValueError(f"a BPE model with the word end {END} is needed")
        vocab, merges = model["vocab"], model["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.labels = [""] * (1 + max([*vocab.values(), *(t["id"] for t in conf["added_tokens"])]))
        for text, i in [*vocab.items(), *((t["content"], t["id"]) for t in conf["added_tokens"])]:
            self.labels[i] = text
        self._compile(vocab, merges)

    def _compile(self, vocab: dict[str, int], merges: list[list[str]]) -> None:
        """Apply the merge gadgets and store the result as bit rows.

        Row y holds, for each state, whether that state has an arc y.  A row
        only changes when a merge names its token, so the states added since
        are filled in then: each took its arcs from an older state.
        """
        made = {u + v for u, v in merges}
        chars = [t for t in vocab if t not in made and len(t.removesuffix(END)) == 1]
        state = {t: i for i, t in enumerate(t for t in chars if not t.endswith(END))}
        copied = np.zeros(len(state) + sum(not v.endswith(END) for _, v in merges), np.int64)
        rows = {t: np.ones(len(state), bool) for t in chars}
        # One array for all rows, which goes back to the system as a whole.
        packed = np.zeros((len(self.labels), len(copied) // 8 + 1), np.uint8)
        lengths: dict[str, int] = {}

        def row(token: str) -> np.ndarray:
            known = rows.pop(token, None)
            if known is None:
                known = np.unpackbits(packed[vocab[token]], count=lengths[token]).view(bool)
            old, now = len(known), len(state)
            if old == now:
                return known
            source = copied[old:now]
            while (late := source >= old).any():
                source = np.where(late, copied[source], source)
            return np.concatenate([known, known[source]])

        for u, v in merges:
            after_v = row(v)
            after_u = after_v if u == v else row(u)
            if not v.endswith(END):
                copied[len(state)] = state[v]
                state[u + v] = len(state)
                after_v = np.append(after_v, after_v[state[v]])
                after_u = after_v if u == v else np.append(after_u, after_u[state[v]])
            after_v[state[u]] = False
            for token, bits in ((v, after_v), (u, after_u), (u + v, after_u)):
                lengths[token] = len(bits)
                packed[vocab[token], :(len(bits) + 7) // 8] = np.packbits(bits)

        # Tokens with equal rows share one.  A trie of the tokens' characters
        # leads to their arcs (id, row, next state): under "" those inside a
        # word, under END those that finish it.
        shared: dict[bytes, int] = {}
        self._trie: dict = {}
        self._width = (len(state) + 7) // 8
        for token in [*chars, *(u + v for u, v in merges)]:
            key = np.packbits(row(token), bitorder="little").tobytes()
            node = self._trie
            for c in token.removesuffix(END):
                node = node.setdefault(c, {})
            at = shared.setdefault(key, len(shared)) * self._width
            node[END if token.endswith(END) else ""] = vocab[token], at, state.get(token, -1)
        self._table = b"".join(shared)

    def _arcs(self, word: str, at: int, state: int) -> list[tuple[int, int, int]]:
        """Arcs (end, id, next state) that the state has at a place in a word,
        the longest last."""
        table, byte, bit = self._table, state >> 3, 1 << (state & 7)
        found, node, end, n = [], self._trie, at, len(word)
        while end < n:
            node = node.get(word[end])
            if node is None:
                return found
            end += 1
            arc = node.get("" if end < n else END)
            if arc and (state < 0 or table[arc[1] + byte] & bit):
                found.append((end, arc[0], arc[2]))
        return found

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-token, given in the vocabulary's byte alphabet.

        All paths to a place in the word agree on the state there, so a place
        that led nowhere is never tried again.
        """
        ids: list[int] = []
        places, open_arcs, dead = [0], [self._arcs(word, 0, -1)], set()
        while open_arcs:
            if not open_arcs[-1]:
                dead.add(places.pop())
                open_arcs.pop()
                if ids:
                    ids.pop()
                continue
            end, token, state = open_arcs[-1].pop()
            if end == len(word):
                return [*ids, token]
            if end not in dead:
                ids.append(token)
                places.append(end)
                open_arcs.append(self._arcs(word, end, state))
        raise ValueError(f"no tokens spell {word!r}")

    def decode(self, ids: bytes) -> str:
        """The arc labels of packed ids, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Ids(dict):
    """Packed ids by word, filled on first use."""

    def __init__(self, automaton: MergeAutomaton, splitter: PreTokenizer):
        self.automaton, self.splitter = automaton, splitter

    def __missing__(self, word: str) -> bytes:
        if word in self.splitter.specials:
            ids = [self.splitter.specials[word]]
        else:
            ids = [i for p in self.splitter.pretokens(word) for i in self.automaton.encode(spelled(p))]
        packed = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class Codec:
    """Whole-text encoder and decoder; ids are packed as little-endian
    unsigned 32-bit integers."""

    def __init__(self, spec: str):
        self.splitter = PreTokenizer(spec)
        self.automaton = MergeAutomaton(spec)
        self.ids = _Ids(self.automaton, self.splitter)

    def encode(self, text: str) -> bytes:
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        return b"".join(map(self.ids.__getitem__, self.splitter.words(text)))

    def decode(self, ids: bytes) -> str:
        return self.automaton.decode(ids)


class _Pickled:
    """Pickled bytes that turn into their object where they are unpickled next."""

    def __init__(self, data: bytes):
        self.data = data

    def __reduce__(self):
        return pickle.loads, (self.data,)


@functools.lru_cache(maxsize=1)
def compiled_codec(spec: str) -> _Pickled:
    """The codec of a tokenizer, ready to be broadcast (about 27 MB for 50,000
    tokens).  One task compiles it, which takes ten times that memory, so the
    process that plans the jobs stays small."""
    def compile_once(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"codec": pa.array([pickle.dumps(Codec(spec))], pa.binary())})

    one = SparkSession.active().range(0, 1, 1, 1).mapInArrow(compile_once, "codec binary")
    return _Pickled(bytes(one.collect()[0].codec))


def encode_texts(docs: DataFrame, spec: str, text: str = "text",
                 ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add a binary column with every text's token ids, packed as
    little-endian unsigned 32-bit integers, and optionally the text that
    they decode to.

    A null text counts as empty and gives no ids.  Texts of any length are
    encoded whole, repeated rows each get their ids, and an empty table stays
    empty.  A column already named ``ids`` or ``decoded`` is replaced.  The
    work is one pass without a shuffle.
    """
    new = [ids, *([decoded] if decoded else [])]
    kept = [c for c in docs.columns if c not in new]
    source = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(kept)],
                         F.coalesce(docs[text], F.lit("")).alias("t"))
    fields = [f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(kept)]
    fields += ["ids binary", *(["decoded string"] if decoded else [])]
    compiled = docs.sparkSession.sparkContext.broadcast(compiled_codec(spec))

    def run(batches):
        tool = compiled.value
        for batch in batches:
            texts, start, packed, size = batch.column(batch.num_columns - 1), 0, [], 0
            for i in range(batch.num_rows):
                packed.append(tool.encode(texts[i].as_py()))
                size += 3 * len(packed[-1])
                if size > BATCH_BYTES or i + 1 == batch.num_rows:
                    columns = batch.slice(start, len(packed)).columns[:-1]
                    columns.append(pa.array(packed, pa.binary()))
                    if decoded:
                        columns.append(pa.array([tool.decode(x) for x in packed], pa.string()))
                    names = [f.split(" ")[0] for f in fields]
                    yield pa.RecordBatch.from_arrays(columns, names)
                    start, packed, size = i + 1, [], 0

    return source.mapInArrow(run, ", ".join(fields)).toDF(*kept, *new)


def bpe_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document: its number of tokens and digests of
    its ids and of the decoded text, to compare encoders and stored ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    coded = encode_texts(docs, tokenizer_spec(tokenizer), decoded="decoded")
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
