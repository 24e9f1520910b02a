"""Count the tokens of texts under a unigram vocabulary, sharing the work between words in a trie."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from plantaudit.llm.words import powers, mix, split_words, text_slices

SPACE_MARK = "▁".encode()
_BASE = 0xA24BAED4963EE407 | 1
_SLICE = 1 << 20
_LONG_WORD = 300
_TRIE_WORDS = 20_000
_KNOWN_WORDS = 1 << 20


@dataclass
class Vocabulary:
    """Log probabilities of the pieces, also by sorted hash; ``byte`` is that of one byte as a piece."""

    pieces: dict[bytes, float]
    hashes: np.ndarray
    scores: np.ndarray
    longest: int
    byte: float


def vocabulary(pieces: dict[bytes, float]) -> Vocabulary:
    """Any byte that no piece covers is a piece of its own, less probable than every other."""
    names = list(pieces)
    data = np.frombuffer(b"".join(names), dtype=np.uint8)
    ends = np.cumsum([len(x) for x in names])
    starts = ends - np.array([len(x) for x in names])
    hashes = _hash(_prefix(data), starts, ends)
    order = np.argsort(hashes)
    scores = np.array([pieces[x] for x in names])[order]
    return Vocabulary(pieces, hashes[order], scores, max(map(len, names)), float(scores.min()) - 10.0)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a sentencepiece model; by default piece_bpe_32k.model in the folder TOKENIZER_DIR.

    A unigram model has log probabilities. A merge model has ranks only; its pieces get the
    probabilities that Zipf's law gives to their ranks.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():
        scores = -np.log(1.0 - scores + scores.max()) - np.log(np.log(len(ids)) + 0.5772)
    return vocabulary({model.id_to_piece(i).encode(): float(s) for i, s in zip(ids, scores, strict=True)})


def _prefix(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=out[1:])
    return out


def _hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    inverse = powers(pow(_BASE, -1, 1 << 64), len(prefix))
    return mix((prefix[end] - prefix[start]) * inverse[start] + (end - start).astype(np.uint64))


class TrieCounter:
    """Token counts of words, each the number of pieces on its most probable path.

    Words are laid into a trie by sorting them. Going down a level at a time, each node, a prefix
    that several words may share, gets its forward score once: the best over all pieces that end
    there of the score where the piece starts plus the piece's own. Of equal scores the one with
    fewer pieces counts. The count at a word's last node is kept for later texts.
    """

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[vocab.hashes >> np.uint64(44)] = True
        self.known = np.zeros(0, dtype=np.uint64)
        self.counts = np.zeros(0, dtype=np.int64)

    def long_word_count(self, word: bytes) -> int:
        """The count of one word, byte by byte: a word of hundreds of bytes shares next to none of its prefixes."""
        longest, pieces = self.vocab.longest, self.vocab.pieces
        path = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            score, count = path[-1]
            best = (score + self.vocab.byte, -count - 1)
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                own = pieces.get(word[start:end])
                if own is not None:
                    score, count = path[start - end]
                    best = max(best, (score + own, -count - 1))
            path = [*path[-longest:], (best[0], -best[1])]
        return path[-1][1]

    def word_counts(self, words: list[bytes]) -> np.ndarray:
        """Counts for distinct words in sorted order."""
        n, longest = len(words), self.vocab.longest
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        size = np.array([len(w) for w in words])
        start = np.cumsum(size) - size
        prefix = _prefix(data)
        score = np.full((longest + 1, n), -np.inf)
        pieces = np.zeros((longest + 1, n), dtype=np.int64)
        score[0] = 0.0
        result = np.zeros(n, dtype=np.int64)
        active = np.arange(n)
        shared = np.zeros(n, dtype=bool)  # equal to the word before as far as now seen
        shared[1:] = True
        for depth in range(1, int(size.max(initial=0)) + 1):
            longer = size[active] >= depth
            # A word after a shorter one can't share this node with it: the shorter one has ended.
            follows = np.r_[False, longer[:-1]] if len(longer) else longer
            shared = (shared & follows)[longer]
            active = active[longer]
            letter = data[start[active] + depth - 1]
            shared[1:] &= letter[1:] == letter[:-1]
            node = np.cumsum(~shared) - 1
            first = active[~shared]
            end = start[first] + depth
            best = score[(depth - 1) % (longest + 1), first] + self.vocab.byte
            count = pieces[(depth - 1) % (longest + 1), first] + 1
            for length in range(1, min(longest, depth) + 1):
                key = _hash(prefix, end - length, end)
                hit = np.flatnonzero(self.maybe[key >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.vocab.hashes, key[hit]), len(self.vocab.hashes) - 1)
                right = self.vocab.hashes[at] == key[hit]
                hit, at = hit[right], at[right]
                level = (depth - length) % (longest + 1)
                new = score[level, first[hit]] + self.vocab.scores[at]
                more = pieces[level, first[hit]] + 1
                better = (new > best[hit]) | (new == best[hit]) & (more < count[hit])
                best[hit[better]], count[hit[better]] = new[better], more[better]
            score[depth % (longest + 1), active] = best[node]
            pieces[depth % (longest + 1), active] = count[node]
            ended = size[active] == depth
            result[active[ended]] = count[node][ended]
        return result

    def text_counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of words and of tokens of each text; 0 for a null or one without words."""
        n_words, out = np.zeros((2, len(column)), dtype=np.int64)
        for at, to, data, offsets in text_slices(column, _SLICE):
            words = split_words(data, offsets)
            n_words[at:to] = np.diff(words.first)
            keys, first, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
            new = ~np.isin(keys, self.known, assume_unique=True)
            if new.any():
                body = data.tobytes()
                named = sorted((SPACE_MARK + body[s:e], k) for s, e, k in zip(
                    words.start[first[new]], words.end[first[new]], keys[new], strict=True))
                if len(self.known) > _KNOWN_WORDS:
                    self.known, self.counts = self.known[:0], self.counts[:0]
                    named = sorted((SPACE_MARK + body[s:e], k) for s, e, k in zip(
                        words.start[first], words.end[first], keys, strict=True))
                long = np.array([len(w) > _LONG_WORD for w, _ in named])
                short = [w for w, _ in named if len(w) <= _LONG_WORD]
                found = np.zeros(len(named), dtype=np.int64)
                found[long] = [self.long_word_count(w) for w, _ in named if len(w) > _LONG_WORD]
                found[~long] = [n for i in range(0, len(short), _TRIE_WORDS) for n in self.word_counts(short[i:i + _TRIE_WORDS])]
                known = np.concatenate([self.known, np.array([k for _, k in named], dtype=np.uint64)])
                order = np.argsort(known)
                self.known, self.counts = known[order], np.concatenate([self.counts, found])[order]
            if len(keys):
                per_word = self.counts[np.searchsorted(self.known, keys)][inverse]
                out[at:to] = np.bincount(words.row, weights=per_word, minlength=to - at).astype(np.int64)
        return n_words, out


def token_count(text: Column, vocab: Vocabulary) -> Column:
    """Number of words and of tokens of each whole text: a struct of words and tokens. Words are parted at white space and begin with a space mark.

    Each task keeps one trie's counts for all its texts (forgotten beyond a million words, which
    changes no count). Null and empty texts have 0 tokens.
    """
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = TrieCounter(vocab)
        for batch in batches:
            words, tokens = trie.text_counts(batch)
            yield pa.StructArray.from_arrays([pa.array(words), pa.array(tokens)], ["words", "tokens"])

    return F.arrow_udf(count, "struct<words:bigint,tokens:bigint>")(text)
