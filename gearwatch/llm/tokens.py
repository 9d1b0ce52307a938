"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

# How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer JSON file. It is read where the job starts and
    travels with the tasks, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary:
    printable Latin-1 characters stand for themselves, the other bytes take the
    code points from 256 on in order."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder giving the ids that the tokenizer JSON defines. Its
    ``encode_ordinary`` takes the names of special tokens in a text as ordinary text.

    It needs the merges to be numbered in their order of priority, which is
    checked, because then a token's id is also its merge rank.
    """
    given = json.loads(vocabulary)
    model, special = given["model"], {t["content"]: t["id"] for t in given.get("added_tokens", ())}
    vocab, letters = model["vocab"], _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special and all(c in letters for c in token)}
    merged = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        raise ValueError("the vocabulary's merges are not numbered in order of priority")
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
