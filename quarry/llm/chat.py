"""Chat formatting as a prefix tree, so that shared opening turns are emitted once.

Conversations that begin with the same turns share nodes of a tree. Every
node holds the tokens of one formatted turn. Read depth-first, the nodes form
one stream of tokens in which each shared turn occurs once; position ids count
from the start of a conversation, and attention intervals name the stretches
of the stream that hold a node's ancestors.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.expressions import staged
from quarry.llm.tokens import shared_tokenizer
from quarry.session import arrow_tasks

TOKENIZER = "byte_bpe_50k.json"
#: Turns under the loss mask.
TRAINED_ROLE = "assistant"
#: Turns encoded in one call, which bounds a task's memory.
TURNS_AT_ONCE = 500

# Strings with which chat templates, this one among them, mark turns.
_MARK = r"(?=/?s>|/?INST\]|/?SYS>|\|)"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _MARK)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _MARK)
_TURN = re.compile(r"<\|([^|]*)\|>(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Break up control strings by one more backslash after their first character."""
    return _ESCAPE.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _UNESCAPE.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Head, escaped text and end of one turn."""
    return f"<|{quote(role, safe=' ')}|>", escape(text), "</s>"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted conversation."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``path``): per conversation, its turns with the node each leads to.

    A node's name is a digest of all turns up to it. Turns are ordered by
    ``turn``, then role and text; a null role or text is empty, and repeated
    rows are turns of their own.
    """
    row = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    node = lambda last, t: F.md5(
        F.concat(last, F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])
    )
    steps = F.aggregate(
        "turns",
        F.array().cast("array<string>"),
        lambda acc, t: F.array_append(
            acc, node(F.coalesce(F.get(acc, F.size(acc) - 1), F.lit("")), t)
        ),
    )
    return ordered.select("conv_id", "turns", steps.alias("path"))


def _encode_nodes(tokenizer) -> callable:
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = tokenizer.value
        for frame in (f[i : i + TURNS_AT_ONCE] for f in frames for i in range(0, len(f), TURNS_AT_ONCE)):
            parts = [p for r, t in zip(frame["role"], frame["text"]) for p in format_turn(r, t)]
            ids = [e.ids for e in own.encode_batch_fast(parts, add_special_tokens=False)]
            out = frame[["node", "path"]].copy()
            out["tokens"] = [a + b + c for a, b, c in zip(ids[::3], ids[1::3], ids[2::3])]
            trained = (frame["role"] == TRAINED_ROLE).to_numpy()
            out["loss_from"] = [len(a) for a in ids[::3]]
            out["loss_to"] = [len(a) + len(b) * int(t) for a, b, t in zip(ids[::3], ids[1::3], trained)]
            yield out

    return encode


def build_tree(paths: DataFrame, tokenizer_path: str) -> DataFrame:
    """The token tree of ``conversation_paths``, one row per node.

    * ``node``, ``depth`` (0 for a first turn) and ``path`` (nodes from the root);
    * ``tokens``, and ``loss_from``/``loss_to``, the trained tokens among them;
    * ``start``: place of the first token in the depth-first stream;
    * ``position``: position id of the first token;
    * ``attends``: the ancestors' intervals (start, end) in the stream. A token also
      sees its own node's tokens before it.
    """
    turns = paths.select(F.explode(F.arrays_zip("turns", "path")).alias("t"), "path").select(
        F.col("t.path").alias("node"),
        F.slice("path", 1, F.array_position("path", F.col("t.path")).cast("int")).alias("path"),
        F.col("t.turns.role").alias("role"),
        F.col("t.turns.text").alias("text"),
    )
    nodes = turns.groupBy("node").agg(*[F.first(c).alias(c) for c in ("path", "role", "text")])
    # Parents sort before their children and a subtree stays together: depth-first order.
    encoded = arrow_tasks(nodes.repartitionByRange("path")).mapInPandas(
        _encode_nodes(shared_tokenizer(paths.sparkSession, tokenizer_path)),
        "node string, path array<string>, tokens array<int>, loss_from int, loss_to int",
    )
    stretch = staged(encoded.withColumn("stretch", F.spark_partition_id()), "chat-nodes")
    size = F.size("tokens").cast("long")
    totals = stretch.groupBy("stretch").agg(F.sum(size).alias("total"))
    before = totals.select(  # one row per partition
        "stretch",
        (F.sum("total").over(Window.orderBy("stretch")) - F.col("total")).alias("before"),
    )
    inner = F.sum(size).over(Window.partitionBy("stretch").orderBy("path")) - size
    places = staged(
        stretch.select("node", "path", "stretch", size.alias("size"), inner.alias("inner"))
        .join(F.broadcast(before), "stretch")
        .select("node", "path", "size", (F.col("before") + F.col("inner")).alias("start")),
        "chat-places",
    )
    ancestors = (
        places.select("node", F.posexplode("path").alias("depth", "above"))
        .join(places.select(F.col("node").alias("above"), "size", "start"), "above")
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "start", "size"))).alias("line"))
    )
    above = F.slice("line", 1, F.size("line") - 1)
    return stretch.join(ancestors, "node").select(
        "node",
        "path",
        (F.size("path") - 1).alias("depth"),
        "tokens",
        "loss_from",
        "loss_to",
        F.element_at("line", -1)["start"].alias("start"),
        F.aggregate(above, F.lit(0).cast("long"), lambda n, a: n + a["size"]).alias("position"),
        F.transform(
            above, lambda a: F.struct(a["start"].alias("start"), (a["start"] + a["size"]).alias("end"))
        ).alias("attends"),
    )


def _digests(tokenizer) -> callable:
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = tokenizer.value
        decode = lambda ids: own.decode([int(i) for i in ids], skip_special_tokens=False)
        for frame in frames:
            rows = []
            for leaf, line in zip(frame["leaf"], frame["line"]):
                formatted = "".join(decode(n["tokens"]) for n in line)
                trained = "".join(
                    unescape(decode(n["tokens"][n["loss_from"] : n["loss_to"]])) for n in line
                )
                turns = parse_turns(formatted)
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append(
                    (
                        leaf,
                        len(turns),
                        hashlib.sha256(told.encode()).hexdigest(),
                        len(trained),
                        hashlib.sha256(trained.encode()).hexdigest(),
                        len(formatted),
                    )
                )
            yield pd.DataFrame(rows, columns=_DIGEST_COLUMNS)

    return read


_DIGEST_COLUMNS = ["leaf", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def read_back(tree: DataFrame, tokenizer_path: str, leaves: DataFrame) -> DataFrame:
    """Decode the conversations that end at ``leaves`` (column ``leaf``) from the tree.

    Returns per leaf the number of turns, a digest of roles and texts, the length
    and digest of the text under the loss mask, and the formatted length.
    """
    line = F.struct("depth", "tokens", "loss_from", "loss_to")
    lines = (
        tree.select(F.col("node").alias("leaf"), F.explode("path").alias("node"))
        .join(leaves, "leaf", "left_semi")
        .join(tree.select("node", line.alias("line")), "node")
        .groupBy("leaf")
        .agg(F.array_sort(F.collect_list("line")).alias("line"))
    )
    return lines.mapInPandas(
        _digests(shared_tokenizer(tree.sparkSession, tokenizer_path)),
        "leaf string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long",
    )


def format_conversations(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) and read them back.

    One row per ``conv_id`` with the digests of ``read_back``, plus the ``leaf`` at
    which it ends. An empty table gives an empty result; rows without a
    ``conv_id`` form one conversation.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    paths = staged(conversation_paths(turns), "chat-paths")
    tree = staged(build_tree(paths, path), "chat-tree")
    ends = paths.select("conv_id", F.element_at("path", -1).alias("leaf"))
    digests = staged(read_back(tree, path, ends.select("leaf").distinct()), "chat-digests")
    return ends.join(digests, "leaf").select("conv_id", *_DIGEST_COLUMNS[1:], "leaf")
