"""Count the tokens of documents, and keep the counts right while documents are edited.

A tokenizer never joins what stands before white space to what follows it, so a
text can be cut there into segments that are encoded apart from each other. The
segments are the leaves of a tree, whose nodes hold the characters and tokens below
them. An edit encodes only the leaves that it touches, with the characters next to
it, and adds up the nodes above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

#: How the tokenizer splits a text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space to the tokenizer; Python also counts the four separators from 0x1C on.
_SPACE = re.escape("".join(c for c in map(chr, range(0x3001)) if c.isspace() and not 0x1C <= ord(c) <= 0x1F))
CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: A leaf ends where the text can be cut first after so many characters.
LEAF_CHARS = 512

EDITS = "array<struct<position:int,removed:int,inserted:string>>"
COUNTED = "doc_id long, text string, tokens long, tree array<int>"


class TokenCounter:
    """Token counts of the segments of a text."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                                          mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})

    def leaves(self, text: str) -> np.ndarray:
        """Characters and tokens of each leaf of a text."""
        leaves, start = [], 0
        while start < len(text):
            cut = CUT.search(text, start + LEAF_CHARS)
            end = cut.start() if cut else len(text)
            leaves.append((end - start, len(self.encoding.encode_ordinary(text[start:end]))))
            start = end
        return np.array(leaves, np.int64).reshape(-1, 2)


@lru_cache(maxsize=2)
def _counter(ranks: bytes) -> TokenCounter:
    return TokenCounter(ranks)


def build_tree(leaves: np.ndarray) -> np.ndarray:
    """Nodes of the tree over the leaves: the root is node 1, and below node i are nodes 2i and 2i + 1."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros((2 * width, 2), np.int64)
    tree[width : width + len(leaves)] = leaves
    _add_up(tree, width, 2 * width - 1)
    return tree


def _add_up(tree: np.ndarray, first: int, last: int) -> None:
    """Renew the sums above the nodes from ``first`` to ``last``."""
    while first > 1:
        first, last = first // 2, last // 2
        tree[first : last + 1] = tree[2 * first : 2 * last + 2 : 2] + tree[2 * first + 1 : 2 * last + 2 : 2]


def leaf_at(tree: np.ndarray, position: int) -> tuple[int, int]:
    """The node of the leaf that holds a character, and the leaf's first character."""
    node, start = 1, 0
    while node < len(tree) // 2:
        node *= 2
        if position - start >= tree[node, 0]:
            start += int(tree[node, 0])
            node += 1
    return node, start


def edit_text(counter: TokenCounter, text: str, tree: np.ndarray, position: int, removed: int, inserted: str) -> tuple[str, np.ndarray, int]:
    """The text and its tree after ``removed`` characters at ``position`` gave
    way to ``inserted``, and how many characters were encoded again."""
    position = min(max(position, 0), len(text))
    removed = min(max(removed, 0), len(text) - position)
    edited = text[:position] + inserted + text[position + removed :]
    if not text:
        return edited, build_tree(counter.leaves(edited)), len(edited)
    # The characters on both sides of the edit may now belong to other pieces.
    first, start = leaf_at(tree, max(position - 1, 0))
    last, last_start = leaf_at(tree, min(position + removed, len(text) - 1))
    end = last_start + int(tree[last, 0]) + len(edited) - len(text)
    leaves = counter.leaves(edited[start:end])
    if len(leaves) <= last - first + 1:
        tree = tree.copy()
        tree[first : last + 1] = 0
        tree[first : first + len(leaves)] = leaves
        _add_up(tree, first, last)
    else:
        half = len(tree) // 2
        every = np.concatenate([tree[half:first], leaves, tree[last + 1 :]])
        tree = build_tree(every[every[:, 0] > 0])
    return edited, tree, end - start


def read_ranks(path: str | None = None) -> bytes:
    """A tokenizer's rank file, by default that in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """doc_id, text, number of tokens and token tree of every document.

    Null texts stay null and have no tokens. Rows that repeat a doc_id are
    counted each. Other columns are left out.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(ranks.value)
        for batch in batches:
            trees = [build_tree(counter.leaves(text or "")) for text in batch["text"]]
            yield batch.assign(tokens=[tree[1, 1] for tree in trees], tree=[tree.ravel() for tree in trees])

    return docs.select("doc_id", "text").mapInPandas(count, COUNTED)


def recount_edited(counted: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Apply the ``edits`` of each row of ``counted``, which has the columns of
    ``count_tokens`` besides. Returns those columns as they are after the edits,
    the tokens before, and the number of characters that were encoded again.

    An edit removes characters at a position and inserts others there. Edits are
    applied in their order; each position counts in the text that the ones
    before left. Positions and lengths beyond the text are cut to it. Nulls in
    an edit count as 0 or as an empty text, and a null text that is edited as an
    empty one. Without edits a row stays as it is.
    """
    ranks = counted.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def recount(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text, tokens, nodes, edits in batch.itertuples(index=False):
                tree, encoded = np.asarray(nodes, np.int64).reshape(-1, 2), 0
                for edit in edits if edits is not None else ():
                    text, tree, more = edit_text(counter, text or "", tree, edit["position"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                    encoded += more
                rows.append((doc_id, text, tree[1, 1], tree.ravel(), tokens, encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "tokens", "tree", "tokens_before", "encoded_chars"])

    return (counted.select("doc_id", "text", "tokens", "tree", "edits")
            .mapInPandas(recount, f"{COUNTED}, tokens_before long, encoded_chars long"))
