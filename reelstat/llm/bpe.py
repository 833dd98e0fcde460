"""Byte-level BPE vocabularies and merging of many pre-tokens at once in NumPy."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import regex

# The split pattern of the vocabularies, with white space spelled out: the
# characters with the Unicode property White_Space.
_SPACE = r"\t-\r \x85\xa0  -     　"
PRE_TOKENS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

_NONE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    bytes_to_ids: np.ndarray   # id of each single byte
    pairs: np.ndarray          # sorted left << 32 | right
    ranks: np.ndarray          # of each pair: lower merges first
    merged: np.ndarray         # id that each pair becomes
    tokens: list[bytes]        # bytes of each id
    special: dict[str, int]    # strings that are one token wherever they stand


def _sorted(pairs, ranks, merged, tokens, special) -> Vocabulary:
    ids = {t: i for i, t in enumerate(tokens)}
    pairs = np.array(pairs, np.int64)
    order = np.argsort(pairs)
    return Vocabulary(np.array([ids[bytes([b])] for b in range(256)], np.int64), pairs[order],
                      np.array(ranks, np.int32)[order], np.array(merged, np.int64)[order], tokens, special)


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in JSON vocabularies: printable Latin-1 for itself, the rest from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def read_json_vocabulary(path: str) -> Vocabulary:
    """A ``tokenizer.json`` file: merges are an ordered list of pairs."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, ids = _byte_letters(), content["model"]["vocab"]
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(letters[c] for c in token)
    merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
    return _sorted([ids[a] << 32 | ids[b] for a, b in merges], range(len(merges)), [ids[a + b] for a, b in merges],
                   tokens, {t["content"]: t["id"] for t in content["added_tokens"]})


@lru_cache(maxsize=2)
def read_rank_vocabulary(path: str) -> Vocabulary:
    """A file of base64 tokens and ranks: any two neighbours whose bytes form a token may merge."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokens = [b""] * (max(ranks.values()) + 1)
    pairs, merged = [], []
    for token, rank in ranks.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs.append(left << 32 | right)
                merged.append(rank)
    return _sorted(pairs, merged, merged, tokens, {})


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def merge_pre_tokens(pre_tokens: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pre-tokens end to end, and how many each has.

    The pre-tokens are one ragged array.  Every step finds the lowest-ranked
    pair of each sequence and merges all its occurrences in all sequences at
    once, from the left where they overlap; sequences without a pair left
    leave the array.
    """
    lengths = np.array([len(p) for p in pre_tokens], np.int64)
    ids = vocabulary.bytes_to_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)]
    owner = np.repeat(np.arange(len(pre_tokens)), lengths)
    rank = np.full(len(ids), _NONE, np.int32)
    becomes = np.zeros(len(ids), np.int64)
    stale = np.arange(len(ids))
    done_ids, done_owner = [], []
    while len(ids):
        stale = stale[stale < len(ids) - 1]
        key = ids[stale] << 32 | ids[stale + 1]
        at = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
        known = (vocabulary.pairs[at] == key) & (owner[stale] == owner[stale + 1])
        rank[stale] = np.where(known, vocabulary.ranks[at], _NONE)
        becomes[stale] = vocabulary.merged[at]
        rank[-1] = _NONE

        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        size = np.diff(np.append(first, len(ids)))
        lowest = np.repeat(np.minimum.reduceat(rank, first), size)
        finished = lowest == _NONE
        done_ids.append(ids[finished])
        done_owner.append(owner[finished])

        hit = np.flatnonzero((rank == lowest) & ~finished)
        run = np.append(True, np.diff(hit) > 1)[:len(hit)]
        place = np.arange(len(hit))
        hit = hit[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
        ids[hit] = becomes[hit]
        keep = ~finished
        keep[hit + 1] = False
        changed = np.zeros(len(ids), bool)
        changed[hit] = True
        ids, owner, rank, becomes, changed = ids[keep], owner[keep], rank[keep], becomes[keep], changed[keep]
        changed[:-1] |= changed[1:]
        stale = np.flatnonzero(changed)
    ids, owner = np.concatenate([*done_ids, ids]), np.concatenate([*done_owner, owner])
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pre_tokens))
