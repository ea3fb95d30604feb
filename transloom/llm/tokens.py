"""Token ids of whole texts by a public tokenizer file, with a cache of the words met before.

White space always ends a token in the word-level vocabularies used here, so a
text's ids are those of its space-separated pieces in order. Each piece is encoded
once in a task; new pieces go to the tokenizer many at a time. Closing
punctuation is a token run of its own, so "word", "Word" and "word," share the ids
of one Latin word, which needs the vocabulary's merges but no normalising.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers
from tokenizers.normalizers import Sequence

END_ID = 1
#: Pieces that a worker remembers before it starts afresh; about 250 bytes each.
_REMEMBERED = 400_000
#: Bytes of text that are encoded at once, but for a longer text.
_AT_ONCE = 4 << 20
_BETWEEN = "\x01"
_CLOSING = ".,;:!?"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class IdEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.between = self._ids(_BETWEEN)
        self.known: dict[str, bytes] = {"": b""}
        #: The same merges for words in lower case that need no other preparation.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def forget(self) -> None:
        """Drop the remembered pieces. Tasks end with it, since Spark keeps their Python process for work of other kinds."""
        self.known = {"": b""}
        pa.default_memory_pool().release_unused()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: Latin words by themselves, with what closes them added, and all others whole."""
        known, words, others = self.known, [], []
        closed, tails = [], []
        for piece in pieces:
            word = piece.rstrip(_CLOSING)
            # Up to U+024F, lower case is one letter for one, and no letter combines with another.
            if word.isalpha() and max(word) < "\u0250" and "\u0130" not in word:
                closed.append(piece)
                words.append(word.lower())
                tails.append(piece[len(word):])
            else:
                others.append(piece)
        self._learn_whole([*others, *set(tails).difference(known)])
        self._learn_words(list(set(words).difference(known)))
        for piece, word, tail in zip(closed, words, tails):
            known[piece] = known[word] + known[tail] if tail else known[word]

    def _learn_words(self, words: list[str]) -> None:
        """Encode lower-case words; each ends with the only id of its own that closes a word."""
        for low in range(0, len(words), 4096):
            group = words[low:low + 4096]
            ids = np.array(self.plain.encode_batch_fast([" ".join(group)], add_special_tokens=False)[0].ids, "<u4")
            flat, start = ids.tobytes(), 0
            for word, end in zip(group, (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), strict=True):
                self.known[word] = flat[start:end]
                start = end

    def _learn_whole(self, pieces: list[str]) -> None:
        odd = [p for p in pieces if _BETWEEN in p]
        for piece in odd:
            self.known[piece] = np.array(self._ids(piece), "<u4").tobytes()
        pieces = [p for p in pieces if _BETWEEN not in p] if odd else pieces
        groups = [pieces[i:i + 256] for i in range(0, len(pieces), 256)]
        joined = [f" {_BETWEEN} ".join(group) for group in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.between[0]), len(ids)) * 4
            flat, start = ids.tobytes(), 0
            for piece, end in zip(group, ends.tolist()):
                self.known[piece] = flat[start:end]
                start = end + 4

    def _encode(self, texts: pa.Array) -> list[bytes]:
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = pieces.flatten().dictionary_encode()
        own = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _REMEMBERED:
            self.forget()
        ids = list(map(self.known.get, own))
        if new := [piece for piece, known in zip(own, ids) if known is None]:
            self._learn(new)
            ids = [self.known[piece] if known is None else known for piece, known in zip(own, ids)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        at = coded.indices.to_numpy()
        counts = lengths[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], counts)
        flat = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        offsets = pieces.offsets.to_numpy()
        cuts = (4 * ends[offsets - offsets[0]]).tolist()
        return [flat[low:high] for low, high in zip(cuts[:-1], cuts[1:])]

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; none for a null text."""
        texts, out, low = pc.fill_null(texts, ""), [], 0
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _AT_ONCE, "right")))
            out += self._encode(texts.slice(low, high - low))
            low = high
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> IdEncoder:
    """The encoder of this process for the vocabulary at ``path``."""
    return IdEncoder(path)
