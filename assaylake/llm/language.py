"""Language identification, word by word, with a linear-chain conditional random field.

Documents mix languages, so every word gets its own label: affixes, character n-grams and a
lexicon entry of the word score the languages, learned transitions score the change from one
word to the next, and forward-backward turns both into the probability of each language at
each word. The document's language is the one with the largest summed probability; its
score is that language's share.

The model is fitted on the driver from a bounded number of labelled documents, broadcast
(a table of ``FEATURE_SLOTS`` weights per language) and applied to whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents per language that the model is fitted on, and the longest text among them.
DOCS_PER_LANGUAGE = 120
FIT_CHARS = 200_000
FEATURE_SLOTS = 1 << 16
FEATURES_PER_WORD = 24
#: Letters of a word at most: its affixes, lexicon entry and trigrams fill the features.
WORD_LETTERS = FEATURES_PER_WORD - 7 + 2
#: Words that the lexicon keeps per language.
LEXICON_WORDS = 2_000
#: Words between two changes of language in the sequences that transitions are learned from.
SWITCH_WORDS = 12
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")
_BREAK = re.compile(r"[\W\d_]")
_CACHE_WORDS = 600_000
#: Characters of a text that are taken apart at a time, and words that are labelled at a time.
_PART_CHARS = 1 << 20
_PART_WORDS = 50_000
_CHUNK = 256


def words_of(text: str | None) -> list[str]:
    """The lower-cased words: runs of letters.

    A run of more than ``WORD_LETTERS``, such as a clause in a script without spaces, is cut
    into words of about equal length.
    """
    words = _WORD.findall(text.lower()) if text else []
    if not all(map(str.isalpha, words)):  # fractions, superscripts and circled numbers are no letters
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    if max(map(len, words), default=0) <= WORD_LETTERS:
        return words
    return [part for word in words for part in _parts(word)]


def _parts(run: str) -> list[str]:
    if len(run) <= WORD_LETTERS:
        return [run]
    size = -(-len(run) // -(-len(run) // WORD_LETTERS))
    return [run[i : i + size] for i in range(0, len(run), size)]


def word_features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Feature slots of a word: affixes of 1 to 3 letters, bigrams and trigrams, lexicon entry.

    All trigrams of up to ``WORD_LETTERS`` letters count, and as many bigrams as there is room
    for in ``FEATURES_PER_WORD``.
    """
    names = [f"^{word[:n]}" for n in (1, 2, 3)] + [f"{word[-n:]}$" for n in (1, 2, 3)]
    names.append(f"={word}" if word in lexicon else "?")
    names += [word[i : i + 3] for i in range(len(word) - 2)] + [word[i : i + 2] for i in range(len(word) - 1)]
    return [crc32(name.encode("utf-8", "surrogatepass")) % (FEATURE_SLOTS - 1) + 1 for name in names[:FEATURES_PER_WORD]]


def feature_table(words: list[str], lexicon: dict[str, int]) -> np.ndarray:
    """Feature slots of all words, one row each, filled up with slot 0 (which has no weight)."""
    table = np.zeros((len(words), FEATURES_PER_WORD), dtype=np.int32)
    for i, word in enumerate(words):
        slots = word_features(word, lexicon)
        table[i, : len(slots)] = slots
    return table


def marginals(emission: np.ndarray, transition: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences laid end to end.

    ``emission`` has a positive row of label weights per word, ``transition`` the positive
    weights of one label after another, ``lengths`` the words of each sequence. Returns the
    label probabilities per word and the summed probabilities of the label pairs.

    Sequences are cut into chunks that are worked on side by side. A first pass gives each
    chunk's transfer matrix, from which the exact messages at its borders follow, so the
    result is that of one pass over the whole sequence.
    """
    labels = emission.shape[1]
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return np.zeros((0, labels)), np.zeros((labels, labels))
    per_sequence = -(-lengths // _CHUNK)
    first = np.cumsum(per_sequence) - per_sequence
    within = np.arange(per_sequence.sum()) - np.repeat(first, per_sequence)
    start = np.repeat(np.cumsum(lengths) - lengths, per_sequence) + within * _CHUNK
    size = np.minimum(np.repeat(lengths, per_sequence) - within * _CHUNK, _CHUNK)
    steps = int(size.max())
    at = start[:, None] + np.arange(steps)
    real = np.arange(steps) < size[:, None]
    weight = emission[np.where(real, at, 0)]

    def norm(x: np.ndarray, axes) -> np.ndarray:
        return x / x.sum(axes, keepdims=True)

    into = np.full((len(start), labels), 1.0 / labels)  # label weights in front of each chunk
    out_of = np.ones((len(start), labels))  # and behind it
    if per_sequence.max() > 1:
        transfer = np.tile(np.eye(labels), (len(start), 1, 1))
        for t in range(steps):
            step = norm((transfer @ transition) * weight[:, t, None, :], (1, 2))
            transfer = np.where(real[:, t, None, None], step, transfer)
        for depth in range(1, int(per_sequence.max())):
            here = first[per_sequence > depth] + depth
            into[here] = norm(np.einsum("ni,nij->nj", into[here - 1], transfer[here - 1]), 1)
        for depth in range(int(per_sequence.max()) - 1, 0, -1):
            here = first[per_sequence > depth] + depth
            out_of[here - 1] = norm(np.einsum("nij,nj->ni", transfer[here], out_of[here]), 1)

    forward = np.empty((len(start), steps, labels))
    message = into
    for t in range(steps):
        step = norm((message @ transition) * weight[:, t], 1)
        message = forward[:, t] = np.where(real[:, t, None], step, message)
    pairs = np.zeros((labels, labels))
    backward = np.empty_like(forward)
    message = out_of
    for t in range(steps - 1, -1, -1):
        backward[:, t] = message
        before = forward[:, t - 1] if t else into
        behind = weight[:, t] * message
        both = before[:, :, None] * transition * behind[:, None, :]
        pairs += (norm(both, (1, 2)) * real[:, t, None, None]).sum(0)
        message = np.where(real[:, t, None], norm(behind @ transition.T, 1), message)
    return norm(forward * backward, 2)[real], pairs


@dataclass
class LanguageModel:
    """Fitted weights; ``languages`` orders the labels."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transition: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        """Positive label weights of distinct words."""
        scores = self.weights[feature_table(words, self.lexicon)].sum(1)
        return np.exp(scores - scores.max(1, keepdims=True)) + 1e-9


def fit(texts: list[str], languages: list[str], rounds: int = 30, seed: int = 7) -> LanguageModel | None:
    """Fit the random field on labelled texts; None without a labelled word.

    Training sequences switch between texts of all languages every ``SWITCH_WORDS`` words or
    so, which is what the transitions are learned from. Weights follow the gradient of the
    likelihood: features and label pairs observed, less those expected by forward-backward.
    """
    names = sorted(set(languages))
    runs, lexicon_counts = [], {name: Counter() for name in names}
    rng = np.random.default_rng(seed)
    for text, language in zip(texts, languages):
        words = words_of(text)
        lexicon_counts[language].update(words)
        at = 0
        while at < len(words):
            step = 1 + rng.poisson(SWITCH_WORDS)
            runs.append((names.index(language), words[at : at + step]))
            at += step
    if not runs:
        return None
    lexicon = {w: 1 for counts in lexicon_counts.values() for w, _ in counts.most_common(LEXICON_WORDS)}
    runs = [runs[i] for i in rng.permutation(len(runs))]
    place: dict[str, int] = {}
    word_at = np.array([place.setdefault(w, len(place)) for _, words in runs for w in words])
    label = np.repeat([k for k, _ in runs], [len(words) for _, words in runs])
    table = feature_table(list(place), lexicon)
    n, k = len(word_at), len(names)
    lengths = np.full(-(-n // _CHUNK), _CHUNK)
    lengths[-1] = n - _CHUNK * (len(lengths) - 1)
    joined = np.arange(1, n) % _CHUNK != 0
    observed_pairs = np.zeros((k, k))
    np.add.at(observed_pairs, (label[:-1][joined], label[1:][joined]), 1)
    observed = np.zeros((len(place), k))
    np.add.at(observed, (word_at, label), 1)

    weights, change = np.zeros((FEATURE_SLOTS, k)), np.zeros((k, k))
    steps = [np.zeros_like(weights), np.zeros_like(change)]
    scale = [np.full_like(weights, 1e-8), np.full_like(change, 1e-8)]
    flat = table.ravel()
    for _ in range(rounds):
        model = LanguageModel(names, lexicon, weights, np.exp(change))
        emission = np.exp((s := weights[table].sum(1)) - s.max(1, keepdims=True)) + 1e-9
        expected, pairs = marginals(emission[word_at], model.transition, lengths)
        by_word = observed.copy()
        for j in range(k):
            by_word[:, j] -= np.bincount(word_at, expected[:, j], minlength=len(place))
        slope = np.stack(
            [np.bincount(flat, np.repeat(by_word[:, j], FEATURES_PER_WORD), minlength=FEATURE_SLOTS) for j in range(k)], 1
        )
        # The first word of a sequence follows no other; its share is taken out evenly.
        pairs *= observed_pairs.sum() / max(pairs.sum(), 1e-9)
        for i, (value, gradient) in enumerate(((weights, slope / n - 1e-5 * weights), (change, (observed_pairs - pairs) / n))):
            scale[i] += gradient**2
            steps[i] = 0.5 * steps[i] + gradient / np.sqrt(scale[i])
            value += 0.3 * steps[i]
        weights[0] = 0
    return LanguageModel(names, lexicon, weights, np.exp(change))


def fit_on(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = DOCS_PER_LANGUAGE,
) -> LanguageModel | None:
    """Fit on whole texts of at most ``docs_per_language`` labelled documents of each language.

    The documents are those with the smallest hashes of their ids, so every run picks the
    same ones; texts of more than ``FIT_CHARS`` characters are passed over. None when no
    document has a label and a word.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) <= FIT_CHARS)).select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    first = F.row_number().over(order) <= docs_per_language
    picked = labelled.select("doc_id", "lang").withColumn("first", first).where("first").select(F.col("doc_id").alias("_picked"))
    found = labelled.join(F.broadcast(picked.distinct()), F.col("doc_id").eqNullSafe(F.col("_picked")), "left_semi")
    # Rows that share an id, or have none, were all found by it.
    by_text = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    rows = found.withColumn("nth", F.row_number().over(by_text)).where(F.col("nth") <= docs_per_language).collect()
    rows.sort(key=lambda r: (r.lang, str(r.doc_id), r.text))
    return fit([r.text for r in rows], [r.lang for r in rows])


_RESULT = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_LANGUAGES = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label every whole text by the language of its words.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``languages``: the share of
    each language that has at least one percent of the words, largest first. A text that is
    null or has no letter is ``und`` with score 0, as is every text without a model. Equal
    shares go to the language first in the alphabet. Repeated rows and null ids come back as
    given, binary ids as binary. Other columns of ``docs`` are ignored.
    """
    id_type = "binary" if dict(docs.dtypes)[id_col] == "binary" else "long"
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).cast(id_type).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda batches: _label(batches, shared.value), f"doc_id {id_type}, {_RESULT}")


def _label(batches: Iterable[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    """Label the texts of each batch, taking them out of it one at a time."""
    known: dict[str, int] = {}
    table = np.zeros((0, len(model.languages) if model else 0))
    for batch in batches:
        sums, lengths = np.zeros((len(batch), table.shape[1])), np.zeros(len(batch), dtype=np.int64)
        for texts, parts in _word_parts(text.as_py() for text in (batch.column("text") if model else [])):
            if len(known) > _CACHE_WORDS:
                known, table = {}, table[:0]
            fresh = list({word for words in parts for word in words if word not in known})
            if fresh:
                known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
                new = [model.emissions(fresh[i : i + 20_000]) for i in range(0, len(fresh), 20_000)]
                table = np.concatenate([table, *new])
            size = np.array([len(words) for words in parts])
            places = np.fromiter((known[word] for words in parts for word in words), dtype=np.int64, count=size.sum())
            probable, _ = marginals(table[places], model.transition, size)
            np.add.at(sums, texts, np.add.reduceat(probable, np.cumsum(size) - size, axis=0))
            np.add.at(lengths, texts, size)
        out = _shares(sums, lengths, model)
        columns = [
            batch.column("doc_id"),
            pa.array([x[0]["lang"] if x else UNDETERMINED for x in out], pa.string()),
            pa.array([min(1.0, x[0]["share"]) if x else 0.0 for x in out], pa.float64()),
            pa.array([[y for y in x if y["share"] >= 0.01] for x in out], _LANGUAGES),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "languages"])


def _word_parts(texts: Iterable[str | None]) -> Iterator[tuple[list[int], list[list[str]]]]:
    """The words of all texts, some ``_PART_WORDS`` at a time: which texts, and their words.

    A text of more than ``_PART_CHARS`` characters comes in several parts, cut between words.
    """
    which, parts, size = [], [], 0
    for nth, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            cut = _BREAK.search(text, at + _PART_CHARS) if len(text) - at > _PART_CHARS else None
            end = cut.start() if cut else len(text)
            words, at = words_of(text[at:end]), end
            if words:
                which.append(nth)
                parts.append(words)
                size += len(words)
            if size >= _PART_WORDS:
                yield which, parts
                which, parts, size = [], [], 0
    if parts:
        yield which, parts


def _shares(sums: np.ndarray, lengths: np.ndarray, model: LanguageModel | None) -> list[list[dict]]:
    """For every text its languages and their shares of the words, largest first."""
    shares = sums / np.maximum(lengths, 1)[:, None]
    order = np.argsort(-shares, axis=1, kind="stable")
    return [
        [{"lang": model.languages[j], "share": float(shares[i, j])} for j in order[i]] if lengths[i] else [] for i in range(len(lengths))
    ]


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for measuring: a quarter, by checksum of its id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2
