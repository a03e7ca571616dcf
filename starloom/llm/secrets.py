"""Secrets in text: fixed patterns, and others found by a conditional random field.

Passwords and tokens assigned to telling names, access keys and long hexadecimal
strings follow fixed patterns.  Their places in a bounded sample of texts train a
linear-chain conditional random field, which tags each token as the begin of a
secret, inside one or outside.  It looks at the token's shape, at the words
around it and at features of the whole file, so it also finds secrets under
names and in forms that no pattern lists.  The best tags of a text are decoded
by the Viterbi algorithm, for many texts at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
#: Words of which every assignment has one; most texts have none.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
LEAST_VALUE = 8

#: The model is fitted on at most this many windows with secrets, and as many without, those with
#: the smallest hashes.
FIT_WINDOWS = 2000
WINDOW = 24
BEGIN, INSIDE, OUTSIDE = range(3)
#: Where the token stands that a feature describes, seen from the tagged one.
ROLES = (0, -1, -2, -3, 1)
#: Features must occur in this many windows.  More steps or a lower penalty fit the sample closer.
LEAST_WINDOWS, STEPS, RATE, PENALTY = 3, 80, 0.2, 1e-4
#: Texts are tagged together up to about this many tokens.
TAGGED_TOKENS = 1 << 21
KEPT_TOKENS = 1 << 20

_APART = b"\"'`,;|<>(){}[]"
_SPACED = bytes(32 if c < 33 or c == 127 or c in _APART else c for c in range(256))
_TOKEN = re.compile(rb"[=:]|[^\x00-\x20\x7f=:" + re.escape(_APART) + rb"]+")
_SHAPE = bytes(97 if c >= 128 or 97 <= c <= 122 else 65 if 65 <= c <= 90 else 57 if 48 <= c <= 57 else c
               for c in range(256))
_PARTS = bytes(32 if c in b"_.-" else c for c in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)
#: Tokens that may be secrets though no fixed pattern says so.
_UNSURE = re.compile(rb"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/_-]{16,}")
_HEX_WORD = re.compile(rb"[0-9a-f]+|[0-9A-F]+")


def base_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Spans by the fixed patterns: start, kind (its place in KINDS), end, and start of the secret."""
    lower = text.lower()
    found = [(m.start(), 0, m.end(), m.start(1)) for m in ASSIGN.finditer(text)
             if m.end() - m.start(1) >= LEAST_VALUE] if any(name in lower for name in NAMES) else []
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def tokens_of(text: bytes) -> list[bytes]:
    """Words, and the signs "=" and ":", which stand alone."""
    return text.translate(_SPACED).replace(b"=", b" = ").replace(b":", b" : ").split()


def token_places(text: str) -> list[tuple[int, int]]:
    """Start and end of each token, in code points."""
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _TOKEN.finditer(data)]
    if len(data) == len(text):
        return places
    point = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    return [(int(point[a]) - 1, int(point[b - 1])) for a, b in places]


def names_in(token: bytes) -> list[bytes]:
    """The first words of a name such as ``aws_secret-key``."""
    return token.lower().translate(_PARTS).split()[:4]


def described(token: bytes) -> tuple[list[str], list[str]]:
    """Features of a token for its own tag, and for the tags of its neighbours."""
    shape = _RUN.sub(rb"\1", token.translate(_SHAPE)).decode()
    digits = sum(48 <= c <= 57 for c in token)
    sort = ("word" if not digits and shape in ("a", "A", "Aa") else "number" if digits == len(token)
            else "mixed" if digits else token.decode() if token in (b"=", b":") else "signs")
    size = f"{sort} of {min(len(token).bit_length(), 7)}"
    own = [sort, size, f"shape {shape[:6]}", f"turns {min(len(shape), 12) // 2}", f"digits {4 * digits // (len(token) or 1)}"]
    if digits and _HEX_WORD.fullmatch(token):
        own.append(f"hex of {min(len(token) // 4, 8)}")
    return own, [sort, *(f"name {part.decode('utf-8', 'replace')}" for part in names_in(token))]


def file_features(tokens: list[bytes]) -> list[str]:
    """How much a text looks like a settings file or code."""
    signs = tokens.count(b"=") + tokens.count(b":")
    return [f"file signs {min(16 * signs // (len(tokens) or 1), 4)}", f"file size {min(len(tokens).bit_length() // 2, 6)}"]


@dataclass
class Tagger:
    """Weights by feature and tag, weights of neighbouring tags, and the tokens seen so far."""

    weights: dict[str, np.ndarray]
    turns: np.ndarray
    rows: dict[bytes, int] = field(default_factory=dict)
    alike: dict[tuple, int] = field(default_factory=dict)
    vectors: list[np.ndarray] = field(default_factory=lambda: [np.zeros((len(ROLES), 3), np.float32)])

    def __post_init__(self) -> None:
        self.names = {f.split(" name ")[1].encode() for f in self.weights if " name " in f}

    def row(self, token: bytes) -> int:
        """The row of ``vectors`` with the token's weights for each role.

        Tokens of one shape share it, unless they are hexadecimal or hold a name that matters.
        """
        shape = token.translate(_SHAPE)
        key = (shape, b"9" in shape and bool(_HEX_WORD.fullmatch(token)),
               *(name for name in names_in(token) if name in self.names))
        found = self.alike.get(key)
        if found is None:
            own, near = described(token)
            vector = np.zeros((len(ROLES), 3), np.float32)
            for at, role in enumerate(ROLES):
                for feature in near if role else own:
                    vector[at] += self.weights.get(f"{role} {feature}", 0)
            found = self.alike[key] = len(self.vectors)
            self.vectors.append(vector)
        return found

    def tags(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The best tags of each text's tokens."""
        if len(self.rows) + len(self.vectors) > KEPT_TOKENS:
            self.rows.clear()
            self.alike.clear()
            del self.vectors[1:]
        for token in set().union(*texts) - self.rows.keys():
            self.rows[token] = self.row(token)
        pad = max(map(abs, ROLES))
        sizes = np.array([len(tokens) for tokens in texts])
        starts = pad + np.cumsum(sizes + pad) - sizes - pad
        rows = np.zeros(int(sizes.sum()) + pad * (len(texts) + 1), np.int32)
        files = np.zeros((len(rows), 3), np.float32)
        for start, tokens in zip(starts, texts, strict=True):
            rows[start:start + len(tokens)] = [self.rows[token] for token in tokens]
            files[start:start + len(tokens)] = sum(self.weights.get(f, 0) for f in file_features(tokens))
        vectors = np.array(self.vectors)
        scores = files + vectors[rows, 0]
        for at, role in enumerate(ROLES[1:], 1):
            scores += np.roll(vectors[:, at][rows], -role, axis=0)
        return self._best(scores, starts, sizes)

    def _best(self, scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Viterbi: all texts advance together, the longest first."""
        order = np.argsort(-sizes, kind="stable")
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        first = starts[order]
        came, tags = np.zeros(scores.shape, np.int8), np.full(len(scores), OUTSIDE, np.int8)
        for at, count in enumerate(active):
            here = first[:count] + at
            if at:
                ways = scores[here - 1][:, :, None] + self.turns
                came[here] = ways.argmax(axis=1)
                scores[here] += ways.max(axis=1)
        for at in range(len(active) - 1, -1, -1):
            here = first[:active[at]] + at
            later = active[at + 1] if at + 1 < len(active) else 0
            tags[here[:later]] = came[here[:later] + 1, tags[here[:later] + 1]]
            tags[here[later:]] = scores[here[later:]].argmax(axis=1)
        return [tags[start:start + size] for start, size in zip(starts, sizes, strict=True)]


def _tagged(text: str, spans: list[tuple[int, int, int, int]]) -> tuple[list[bytes], np.ndarray]:
    """The tokens of a text, with their tags by the fixed patterns' secrets."""
    tokens = tokens_of(text.encode("utf-8", "surrogatepass"))
    tags = np.full(len(tokens), OUTSIDE, np.int8)
    if spans:
        places = np.array(token_places(text))
        for _, _, end, start in spans:
            held = np.flatnonzero((places[:, 1] > start) & (places[:, 0] < end))
            fresh = held[tags[held] == OUTSIDE]
            tags[fresh] = INSIDE
            if len(fresh) == len(held):
                tags[held[:1]] = BEGIN
    return tokens, tags


def _windows(docs: DataFrame) -> DataFrame:
    """Tokens with tags: around each text's first secret, or else around its most digits.

    Texts without a fixed pattern's secret but with a token that may be one are left out, as
    nobody knows its tag.
    """
    def digits(token: bytes) -> int:
        return 0 if token.isalpha() else sum(48 <= c <= 57 for c in token)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value.as_py() for value in batch.column(0)]
            spans = [base_spans(text) for text in texts]
            ranks = [xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1 for text in texts]
            rows = []
            for secret in (True, False):
                # Others cannot be among the smallest hashes of all texts.
                chosen = sorted((ranks[at], at) for at in range(len(texts)) if bool(spans[at]) == secret)[:FIT_WINDOWS]
                for rank, at in chosen:
                    tokens, tags = _tagged(texts[at], spans[at])
                    if secret:
                        middle = int(np.flatnonzero(tags == BEGIN)[0])
                    elif any(len(token) >= 16 and _UNSURE.fullmatch(token) for token in tokens):
                        continue
                    else:
                        middle = max(range(len(tokens)), key=lambda i: digits(tokens[i]), default=0)
                    some = slice(max(middle - WINDOW // 2, 0), max(middle - WINDOW // 2, 0) + WINDOW)
                    rows.append((secret, rank, file_features(tokens), tokens[some], tags[some].tolist()))
            columns = zip(*rows, strict=True) if rows else ((),) * 5
            types = pa.bool_(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.binary()), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["secret", "rank", "file", "tokens", "tags"])

    return docs.select("text").where("text is not null").mapInArrow(
        cut, "secret boolean, rank bigint, file array<string>, tokens array<binary>, tags array<int>")


def _fitted(features: np.ndarray, owner: np.ndarray, tags: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``count`` features and of neighbouring tags by gradient steps on the likelihood.

    ``owner`` is the place among all ``tags`` of the token that has a feature.
    """
    weights, turns = np.zeros((count, 3)), np.zeros((3, 3))
    squares, turn_squares = np.full(weights.shape, 1e-6), np.full(turns.shape, 1e-6)
    rows, size = tags.shape
    wanted = np.eye(3)[tags]
    for _ in range(STEPS):
        scores = np.stack([np.bincount(owner, column[features], tags.size) for column in weights.T], axis=1) \
            .reshape(rows, size, 3)
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        moves = np.exp(turns)
        before, after = np.empty_like(scores), np.ones_like(scores)
        before[:, 0] = scores[:, 0] / scores[:, 0].sum(axis=1, keepdims=True)
        for at in range(1, size):
            step = before[:, at - 1] @ moves * scores[:, at]
            before[:, at] = step / step.sum(axis=1, keepdims=True)
        for at in range(size - 2, -1, -1):
            step = (after[:, at + 1] * scores[:, at + 1]) @ moves.T
            after[:, at] = step / step.sum(axis=1, keepdims=True)
        likely = before * after
        slope = (wanted - likely / likely.sum(axis=2, keepdims=True)).reshape(-1, 3)
        step = np.stack([np.bincount(features, column[owner], count) for column in slope.T], axis=1) / rows \
            - PENALTY * weights
        pairs = before[:, :-1, :, None] * moves * (after * scores)[:, 1:, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        turn = (np.einsum("rti,rtj->ij", wanted[:, :-1], wanted[:, 1:]) - pairs.sum(axis=(0, 1))) / rows - PENALTY * turns
        squares += step ** 2
        turn_squares += turn ** 2
        weights += RATE * step / np.sqrt(squares)
        turns += RATE * turn / np.sqrt(turn_squares)
    return weights, turns


def fit_tagger(docs: DataFrame) -> Tagger | None:
    """A tagger that learned from the fixed patterns' secrets in ``docs``; None if there are none."""
    windows = stored(_windows(docs), "secret-windows")
    some = [windows.where(side).orderBy("rank", "tokens").limit(FIT_WINDOWS) for side in ("secret", "not secret")]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, tags = [], []
        for batch in batches:
            for file, tokens, their in zip(*(batch.column(c).to_pylist() for c in ("file", "tokens", "tags")), strict=True):
                parts = [described(token) for token in tokens]
                found.append([[*file, *(f"{role} {f}" for role in ROLES if 0 <= at + role < len(parts)
                                        for f in parts[at + role][role != 0])] for at in range(len(parts))])
                tags.append(their + [OUTSIDE] * (WINDOW - len(their)))
        held = Counter(f for window in found for f in {f for token in window for f in token})
        ids = {f: at for at, f in enumerate(sorted(f for f, n in held.items() if n >= LEAST_WINDOWS))}
        if ids:
            known = [(ids[f], row * WINDOW + at) for row, window in enumerate(found)
                     for at, token in enumerate(window) for f in token if f in ids]
            weights, turns = _fitted(*np.array(known).T, np.array(tags), len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(["", *ids]), pa.array([turns.reshape(-1), *weights], pa.list_(pa.float64()))],
                                             names=["feature", "weights"])

    # The sample is bounded, so it fits into one task.
    rows = some[0].unionAll(some[1]).repartition(1).sortWithinPartitions("secret", "rank", "tokens") \
        .mapInArrow(learn, "feature string, weights array<double>").collect() if not some[0].isEmpty() else []
    weights = {row["feature"]: np.array(row["weights"], np.float32) for row in rows}
    return Tagger(weights, weights.pop("").reshape(3, 3)) if weights else None


def _learned(text: str, tags: np.ndarray, base: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
    """Tagged spans that no fixed pattern touches."""
    places, spans = token_places(text), []
    for at in np.flatnonzero(tags != OUTSIDE):
        start, end = places[at]
        if spans and tags[at] == INSIDE and tags[at - 1] != OUTSIDE:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    return [(start, 3, end) for start, end in spans if not any(s < end and e > start for s, _, e, _ in base)]


SPANS = "array<struct<start:int,kind:int,end:int>>"


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``base_spans`` of the fixed patterns, and ``spans`` with those of the model.

    Spans hold ``start``, ``kind`` (its place in KINDS) and the exclusive ``end``
    in code points, and are sorted by start and kind.  Whole texts are read; a
    null text counts as empty, and repeated rows are answered repeatedly.
    Without any text that follows a pattern, nothing is learned.
    """
    tagger = fit_tagger(docs)
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, found, waiting, size = [], [], [], 0
            for row, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                base.append(base_spans(text))
                found.append([span[:3] for span in base[-1]])
                if tagger:
                    waiting.append((row, text, tokens_of(text.encode("utf-8", "surrogatepass"))))
                    size += len(waiting[-1][2])
                if waiting and (size > TAGGED_TOKENS or row == len(batch) - 1):
                    tags = tagger.tags([tokens for _, _, tokens in waiting])
                    for (at, text, _), their in zip(waiting, tags, strict=True):
                        if (their != OUTSIDE).any():
                            found[at] = sorted(found[at] + _learned(text, their, base[at]))
                    waiting, size = [], 0
            columns = [[[dict(zip(("start", "kind", "end"), span, strict=False)) for span in spans] for spans in side]
                       for side in (base, found)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, spans_type) for c in columns)],
                                             names=["doc_id", "base_spans", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(answer, f"doc_id {kind}, base_spans {SPANS}, spans {SPANS}")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the base spans, and all spans written kind:start:end."""
    def written(spans: str):
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return secret_spans(docs).select("doc_id", *map(count, KINDS[:3]), F.sha2(written("base_spans"), 256).alias("base_sha256"),
                                     written("spans").alias("spans"))
