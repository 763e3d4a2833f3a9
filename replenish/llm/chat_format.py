"""Chat formatting: whole conversations as training text, with the loss restricted to what the assistant says.

Every conversation is rendered with a template, encoded once, and the token
offsets are intersected with the spans of the assistant's texts by binary
search. Control strings that occur inside a text are escaped, so the turns can
be read back from the rendered text exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
FORMATTED = "conv_id long, n_turns long, formatted string, token_ids array<int>, loss_mask array<boolean>, loss_starts array<long>, loss_ends array<long>"


def escape(text: str) -> str:
    """After this no `<|` is left, so the markers are unique; `unescape` reverses it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The rendered conversation and the span of each assistant text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        parts += [head, body, END]
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = formatted.split(TURN)[1:]
    return [tuple(unescape(x) for x in turn.removesuffix(END).split(TEXT)) for turn in turns]


def loss_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[int], list[int]]:
    """A mask over the tokens that overlap a span, and the stretches of text under it.

    A token may reach over the edge of a span; the stretch then ends at the edge.
    """
    mask, starts, ends = np.zeros(len(offsets), dtype=bool), [], []
    for start, end in spans:
        first = int(np.searchsorted(offsets[:, 1], start, side="right"))
        last = int(np.searchsorted(offsets[:, 0], end, side="left"))
        if start < end and first < last:
            mask[first:last] = True
            starts.append(max(start, int(offsets[first, 0])))
            ends.append(min(end, int(offsets[last - 1, 1])))
    return mask, starts, ends


def format_chats(conversations: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row per conversation of `conversations` (conv_id, turn, role, text): its text, tokens and loss mask.

    `tokenizer_json` is the content of a tokenizer file with byte-level offsets.
    Turns follow `turn`, then role and text where it repeats; a null turn comes
    first. A null role or text is empty. Loss falls on the texts of the role
    `assistant`; `loss_starts` and `loss_ends` are the stretches of the
    formatted text, in code points, that the masked tokens cover.
    """
    vocabulary = conversations.sparkSession.sparkContext.broadcast(tokenizer_json)
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer, pre_tokenizers, processors

        tokenizer = Tokenizer.from_str(vocabulary.value)
        tokenizer.encode_special_tokens = True
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                text, spans = render([(t["role"], t["text"]) for t in turns])
                encoded = tokenizer.encode(text, add_special_tokens=False)
                mask, starts, ends = loss_tokens(np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2), spans)
                rows.append((None if pd.isna(conv_id) else int(conv_id), len(turns), text, encoded.ids, mask, starts, ends))
            out = pd.DataFrame(rows, columns=["conv_id", "n_turns", "formatted", "token_ids", "loss_mask", "loss_starts", "loss_ends"])
            yield out.astype({"conv_id": "Int64"})

    return whole.mapInPandas(encode, FORMATTED)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Reads the turns and the text under the loss mask back from formatted conversations, as digests."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[["conv_id"]].astype("Int64")
            turns = [parse(text) for text in batch["formatted"]]
            loss = [
                "".join(unescape(text[a:b]) for a, b in zip(starts, ends))
                for text, starts, ends in zip(batch["formatted"], batch["loss_starts"], batch["loss_ends"])
            ]
            sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
            out["n_turns"] = [len(t) for t in turns]
            out["turns_sha256"] = [sha("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns]
            out["loss_chars"] = [len(text) for text in loss]
            out["loss_sha256"] = [sha(text) for text in loss]
            out["formatted_chars"] = batch["formatted"].str.len()
            out["n_tokens"] = batch["token_ids"].str.len()
            out["n_loss_tokens"] = [int(np.sum(mask)) for mask in batch["loss_mask"]]
            yield out

    return formatted.mapInPandas(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long, n_loss_tokens long",
    )


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
