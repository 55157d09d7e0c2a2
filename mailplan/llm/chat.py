"""Chat turns as training text: typed content parts become text and ordered
placeholders, and a loss mask covers what the assistant says."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailplan.llm.frames import ready_workers

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
PATCH = 28
AUDIO_TOKENS_A_SECOND = 25
PAGE_TOKENS = 1024
LEARNED_ROLE = "assistant"

_OPEN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Text in which no control string can begin: every ``<|`` gets a backslash
    (and one that has some gets one more)."""
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class Flattener:
    """Visits the parts of one turn in order."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        kind = part.get("type") or "text"
        getattr(self, f"visit_{kind}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(escape(part.get("text") or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (-(-max(int(part.get(k) or 0), 1) // PATCH) for k in ("width", "height"))
        self._place("image", part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._place("audio", part, max(1, round((part.get("seconds") or 0) * AUDIO_TOKENS_A_SECOND)))

    def visit_document(self, part: dict) -> None:
        self._place("document", part, max(1, int(part.get("pages") or 0)) * PAGE_TOKENS)

    def visit_other(self, part: dict) -> None:
        self._place("file", part, 1)

    def _place(self, kind: str, part: dict, tokens: int) -> None:
        placeholder = f"<|{kind}_{len(self.attachments)}|>"
        self.text.append(placeholder)
        self.attachments.append({"placeholder": placeholder, "type": part.get("type"), "ref": part.get("ref"), "tokens": tokens})


FORMATTED = ("formatted string, loss_start int, loss_end int, expanded_tokens long, "
             "attachments array<struct<placeholder:string,type:string,ref:string,tokens:long>>")


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end, expanded_tokens, attachments)
    for every row of ``turns`` (conv_id, turn, role, parts as an array of PART).

    A conversation's text is its formatted turns in order of turn.  The loss mask
    is the code points from ``loss_start`` to ``loss_end`` of an assistant's turn
    (equal for others); ``expanded_tokens`` is what the attachments take in place
    of their placeholders.  Each turn is formatted where it lies, so no
    conversation is gathered.  Null roles and texts count as empty, null parts as none."""

    ready_workers()

    @F.pandas_udf(FORMATTED)
    def render(roles: pd.Series, parts: pd.Series) -> pd.DataFrame:
        out = []
        for role, content in zip(roles, parts):
            flat = Flattener()
            for part in content if content is not None else ():
                flat.visit(part or {})
            head = f"{START}{escape(role or '').replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n')}\n"
            body = "".join(flat.text)
            end = len(head) + len(body) * (role == LEARNED_ROLE)
            out.append((f"{head}{body}{END}\n", len(head), end, sum(a["tokens"] for a in flat.attachments), flat.attachments))
        return pd.DataFrame(out, columns=["formatted", "loss_start", "loss_end", "expanded_tokens", "attachments"])

    return (turns.select("conv_id", "turn", render.asNondeterministic()("role", "parts").alias("r"))
            .select("conv_id", "turn", "r.*"))


def text_parts(text: str) -> F.Column:
    """A plain text column as content parts."""
    kinds = dict(x.split(":") for x in PART[7:-1].split(","))
    values = {"type": F.lit("text"), "text": F.coalesce(F.col(text), F.lit(""))}
    return F.array(F.struct(*(values.get(k, F.lit(None)).cast(t).alias(k) for k, t in kinds.items())))


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and the text of a formatted turn, with placeholders where attachments stood."""
    role, body = _TURN.fullmatch(formatted).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return unescape(role), unescape(body)


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted turns, for each conversation: turns,
    SHA-256 of all roles and texts, code points and SHA-256 of the text under
    the loss mask, and formatted code points.

    A conversation's turns pass through one task in order, since a digest needs
    that, but as a stream: only the running digests are in memory.  Rows that share
    a turn number are ordered by their formatted text."""

    ready_workers()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, turns = None, None

        def row() -> tuple:
            return now[0], turns[0], turns[1].hexdigest(), turns[2], turns[3].hexdigest(), turns[4]

        for b in batches:
            done = []
            for conv, text, low, high in zip(b["conv_id"], b["formatted"], b["loss_start"], b["loss_end"]):
                if now is None or conv != now[0] and not (pd.isna(conv) and pd.isna(now[0])):
                    if now is not None:
                        done.append(row())
                    now, turns = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, body = read_turn(text)
                learned = unescape(text[low:high])
                turns[0] += 1
                turns[1].update(f"{role}\n{body}\n".encode("utf-8", "surrogatepass"))
                turns[2] += len(learned)
                turns[3].update(learned.encode("utf-8", "surrogatepass"))
                turns[4] += len(text)
            yield pd.DataFrame(done, columns=columns)
        if now is not None:
            yield pd.DataFrame([row()], columns=columns)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInPandas(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                               "formatted_chars long"))
