"""Token ids of many texts with a file of the `tokenizers` library.

Most of a corpus is made of words it has shown before.  Where a tokenizer
drops white space, a text's tokens are those of its words one after another,
so each different word is encoded once per worker and looked up from then on.
Within a word, a pre-token that is proved to encode alone as one token is
looked up as a whole, and only the others go through the merges.  For any
other tokenizer whole texts are encoded by the library itself.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from ferry.llm import words as W

_SPACES = " \t\n\r\x0b\x0c"
#: Characters that are their own NFC form and whose lower case does not depend on their neighbours.
_PLAIN = regex.compile(r"[!-~¡-¬®-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordEncoder:
    """Encodes words and texts with one tokenizer file and remembers the words."""

    def __init__(self, path: str, remember: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remember = remember
        with open(path, encoding="utf-8") as f:
            self.config = json.load(f)
        self.pattern = self._word_pattern()
        self.apart = self.pattern is not None
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._letters = {b: c for b, c in _byte_letters().items() if b != ord("\n")}
        self._merger = Tokenizer(self.tokenizer.model)
        self._merger.pre_tokenizer = WhitespaceSplit()
        self._closes = self._closing() if self.apart else None
        self._specials = [t["content"] for t in self.config.get("added_tokens", [])]
        self._pieces = regex.compile(f"{self.pattern.pattern}|\\n") if self.apart else None
        self.whole = self._prove_whole() if self.apart else {}
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _word_pattern(self):
        """The pre-token pattern, if no pre-token can reach over white space or depend on it."""
        steps = lambda part, key: (part or {}).get(key) or ([part] if part else [])
        plain = {"NFC", "Lowercase", "Replace"}
        norm = steps(self.config.get("normalizer"), "normalizers")
        pre = steps(self.config.get("pre_tokenizer"), "pretokenizers")
        ok = (all(n["type"] in plain for n in norm) and len(pre) == 2
              and all(n.get("pattern") == {"Regex": "\\s+"} and n.get("content") == " " for n in norm if n["type"] == "Replace")
              and "Lowercase" in {n["type"] for n in norm}
              and pre[0]["type"] == "Split" and pre[0]["behavior"] == "Removed" and pre[0]["invert"]
              and pre[1]["type"] == "ByteLevel" and not pre[1]["add_prefix_space"] and not pre[1]["use_regex"]
              and self.config["model"]["type"] == "BPE"
              and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or any(c in t["content"] for c in _SPACES)
                          for t in self.config.get("added_tokens", [])))
        if not ok or "Regex" not in pre[0]["pattern"]:
            return None
        pattern = regex.compile(pre[0]["pattern"]["Regex"])
        return None if any(pattern.search(f"a{c}a") and c in "".join(pattern.findall(f"a{c}a")) for c in _SPACES) else pattern

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many pre-tokens by the merges alone, and the edges between them."""
        if not pieces:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        letters = "\n".join(pieces).encode().decode("latin-1").translate(self._letters).split("\n")
        if self._closes is None:
            lists = [[t.id for t in self.tokenizer.model.tokenize(x)] for x in letters]
            return np.array([i for x in lists for i in x], np.uint32), np.cumsum([0, *map(len, lists)])
        rows = [" ".join(letters[a:a + 1000]) for a in range(0, len(letters), 1000)]
        ids = np.array([i for row in self._merger.encode_batch_fast(rows, add_special_tokens=False) for i in row.ids], np.uint32)
        return ids, np.concatenate([[0], np.flatnonzero(self._closes[ids]) + 1])

    def _closing(self) -> np.ndarray | None:
        """Which ids close a pre-token, if the vocabulary marks word ends and has every byte in both forms."""
        end, vocab = self.config["model"].get("end_of_word_suffix"), self.config["model"]["vocab"]
        if not end or any(c not in vocab or c + end not in vocab for c in _byte_letters().values()):
            return None
        closes = np.zeros(max(vocab.values()) + 1, bool)
        closes[[i for shown, i in vocab.items() if shown.endswith(end)]] = True
        return closes

    def _prove_whole(self) -> dict[str, int]:
        """Vocabulary strings that, met as a pre-token, give exactly their own id."""
        end = self.config["model"].get("end_of_word_suffix") or ""
        back = {c: b for b, c in _byte_letters().items()}
        maybe = {}
        for shown, i in self.config["model"]["vocab"].items():
            if not shown.endswith(end) or len(shown) == len(end):
                continue
            try:
                text = bytes(back[c] for c in shown[:len(shown) - len(end)]).decode()
            except (KeyError, UnicodeDecodeError):
                continue
            if self.pattern.findall(text) == [text]:
                maybe[text] = i
        ids, edges = self._merge(list(maybe))
        return {text: i for (text, i), a, b in zip(maybe.items(), edges, edges[1:]) if b - a == 1 and ids[a] == i}

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words one after another, and how many each word has."""
        texts = b"\n".join(words).decode("utf-8", "replace").split("\n")
        odd = [k for k, x in enumerate(texts) if not _PLAIN.fullmatch(x)]
        special = regex.compile("|".join(map(regex.escape, self._specials))) if self._specials else None
        if special and special.search("\n".join(texts)):
            odd = sorted({*odd, *(k for k, x in enumerate(texts) if special.search(x))})
        by_library = [e.ids for e in self.tokenizer.encode_batch_fast([texts[k] for k in odd], add_special_tokens=False)]
        for k in odd:
            texts[k] = ""

        pieces = self._pieces.findall("\n".join(texts).lower())
        whole = self.whole.get
        code = np.fromiter((-1 if p == "\n" else whole(p, -2) for p in pieces), np.int64, len(pieces))
        rest = np.flatnonzero(code == -2)
        place: dict[str, int] = {}
        back = np.fromiter((place.setdefault(pieces[i], len(place)) for i in rest.tolist()), np.int64, len(rest))
        merged, edges = self._merge(list(place))
        ids = np.concatenate([merged, np.maximum(code, 0).astype(np.uint32), np.array([i for x in by_library for i in x], np.uint32)])
        at, size = len(merged) + np.arange(len(code)), (code >= 0).astype(np.int64)
        at[rest], size[rest] = edges[back], np.diff(edges)[back]
        owner = np.cumsum(code == -1)
        if odd:  # words that the library encoded come as one more piece each
            n = np.array([len(x) for x in by_library], np.int64)
            order = np.argsort(np.concatenate([owner, odd]), kind="stable")
            at = np.concatenate([at, len(merged) + len(code) + np.cumsum(n) - n])[order]
            size, owner = np.concatenate([size, n])[order], np.concatenate([owner, odd])[order]
        run = np.cumsum(size)
        flat = ids[np.repeat(at - run + size, size) + np.arange(run[-1] if len(run) else 0)]
        return flat, np.bincount(owner, size, len(words)).astype(np.int64)

    def _places(self, w: W.Words) -> np.ndarray:
        """Where each word's ids are remembered; new words are encoded first."""
        different, first, back = np.unique(w.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(different) > self.remember:
            self.forget()
        at = np.searchsorted(self.known, different)
        found = at < len(self.known)
        found[found] = self.known[at[found]] == different[found]
        new = np.flatnonzero(~found)
        if len(new):
            data = w.data.tobytes()
            flat, size = self.encode_words([data[a:b] for a, b in zip(w.starts[first[new]].tolist(), w.ends[first[new]].tolist())])
            keys = np.concatenate([self.known, different[new]])
            order = np.argsort(keys, kind="stable")
            self.known = keys[order]
            self.at = np.concatenate([self.at, len(self.ids) + np.cumsum(size) - size])[order]
            self.size = np.concatenate([self.size, size])[order]
            self.ids = np.concatenate([self.ids, flat])
            at = np.searchsorted(self.known, different)
        return at[back.reshape(-1)]

    def count(self, texts) -> np.ndarray:
        """Number of tokens of each text; a null text has none."""
        if not self.apart:
            return np.diff(self.encode(texts)[1])
        w = W.words_of(texts)
        if not len(w.hashes):
            return np.zeros(len(texts), np.int64)
        place = self._places(w)  # first, as it may add words
        run = np.concatenate([[0], np.cumsum(self.size[place])])
        return run[w.first[1:]] - run[w.first[:-1]]

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and the edges between texts."""
        if not self.apart:
            lists = [e.ids for e in self.tokenizer.encode_batch([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            edges = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
            return np.fromiter((i for x in lists for i in x), np.uint32, int(edges[-1])), edges
        w = W.words_of(texts)
        if not len(w.hashes):
            return np.zeros(0, np.uint32), np.zeros(len(w.first), np.int64)
        place = self._places(w)
        size = self.size[place]
        run = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(self.at[place] - run[:-1], size) + np.arange(run[-1])
        return self.ids[source], run[w.first]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file; it keeps its words from task to task."""
    return WordEncoder(path)
