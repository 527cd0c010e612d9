"""Asking a language model for decisions, from the executors."""

import json
import sys
import time
import urllib.request
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_schema

from claimsift.errors import InvalidInputError
from claimsift.functions.frames import aliased_columns
from claimsift.operators.briefs import DECISION_REQUEST, SYSTEM_PROMPT, Briefs
from claimsift.operators.decisions import (
    DEFAULT_RISK_LEVEL,
    DIRECTIVE_FIELDS,
    FEEDBACK_KINDS,
    RISK_LEVELS,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ATTEMPTS = 3

# What a reply needs for the action on one case, and for everything else.
_TOKENS_PER_ACTION = 96
_TOKENS_PER_REPLY = 512

_REPLY_SCHEMA = pa.schema(
    {
        "run_id": pa.string(),
        "bundle_no": pa.int64(),
        "part_no": pa.int32(),
        "reply_text": pa.string(),
        "prompt_chars": pa.int64(),
        "attempts": pa.int32(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class ChatSettings:
    """``context_tokens`` is the model's window for prompt and reply together, of which ``reply_tokens`` are kept free.

    A prompt is reckoned at ``bytes_per_token``, which is cautious even for text full of figures. At most
    ``parallel_requests`` are under way at once.
    """

    context_tokens: int = 8192
    reply_tokens: int = 2048
    bytes_per_token: float = 2.0
    parallel_requests: int = 8
    pause_seconds: float = 1.0

    def __post_init__(self):
        if (
            self.prompt_bytes < 1
            or self.cases_per_reply < 1
            or self.parallel_requests < 1
        ):
            raise InvalidInputError(
                "The token limits leave no room for a brief or for the action on a case"
            )

    @property
    def prompt_bytes(self) -> int:
        return int(
            (self.context_tokens - self.reply_tokens) * self.bytes_per_token
        ) - len(SYSTEM_PROMPT.encode())

    @property
    def cases_per_reply(self) -> int:
        return (self.reply_tokens - _TOKENS_PER_REPLY) // _TOKENS_PER_ACTION


DEFAULT_SETTINGS = ChatSettings()


class ChatModel(Protocol):
    """Anything picklable that answers a prompt with text, and raises if it can't."""

    name: str

    def answer(self, system_prompt: str, user_prompt: str) -> str: ...


@dataclass(frozen=True)
class HttpChatModel:
    """A model behind an ``/api/chat`` endpoint, as local model servers offer it."""

    url: str
    name: str
    context_tokens: int = DEFAULT_SETTINGS.context_tokens
    reply_tokens: int = DEFAULT_SETTINGS.reply_tokens
    timeout_seconds: float = 300

    def answer(self, system_prompt: str, user_prompt: str) -> str:
        body = {
            "model": self.name,
            "messages": [
                {"role": "system", "content": system_prompt},
                {"role": "user", "content": user_prompt},
            ],
            "format": "json",
            "stream": False,
            "options": {
                "num_ctx": self.context_tokens,
                "num_predict": self.reply_tokens,
            },
        }
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/api/chat",
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            reply = json.load(response)
        tokens_used = reply.get("prompt_eval_count", 0) + reply.get("eval_count", 0)
        if reply.get("done_reason") == "length" or tokens_used >= self.context_tokens:
            raise ValueError("the model ran out of tokens")
        return reply["message"]["content"]


def request_replies(
    briefs: Briefs, model: ChatModel | None, settings: ChatSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row of the reply log per run, with the most attempts that a request took and the error if one failed.

    The cases of a run are sent in bundles, each with the rest of the brief, and spread over the tasks. Unless all
    are answered, the reply is empty and later becomes the fallback decision; so it is without a model. Every action
    on the result asks again, so write it once.
    """
    prompt_bytes = settings.prompt_bytes
    pause_seconds = settings.pause_seconds

    def ask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        error = None
        for bundle in (bundle for batch in batches for bundle in batch.to_pylist()):
            prompts = _build_prompts(
                bundle["opening"],
                bundle["cases"] or [],
                bundle["closing"],
                prompt_bytes,
            )
            for part_no, prompt in enumerate(prompts):
                # While the model is down, pausing for every prompt would only hold the job up.
                reply, attempts, error = _request_with_retries(
                    model, prompt, prompt_bytes, 0 if error else pause_seconds
                )
                values = (
                    bundle["run_id"],
                    bundle["bundle_no"],
                    part_no,
                    reply,
                    len(prompt),
                    attempts,
                    error,
                )
                yield pa.record_batch(
                    [[value] for value in values], schema=_REPLY_SCHEMA
                )

    @arrow_udf("string")
    def merged(replies: pa.Array) -> pa.Array:
        return pa.array(map(merge_replies, replies.to_pylist()), pa.string())

    bundles = briefs.cases.groupBy(
        "run_id",
        *aliased_columns(bundle_no=f"(case_no - 1) DIV {settings.cases_per_reply}"),
    ).agg(
        *aliased_columns(
            cases="sort_array(collect_list(struct(case_no, case_text))).case_text"
        )
    )
    requests = briefs.runs.select("run_id", "opening", "closing").join(
        bundles, "run_id", "left"
    )
    shared_out = requests.repartition(settings.parallel_requests, "run_id", "bundle_no")
    answers = shared_out.mapInArrow(ask_all, from_arrow_schema(_REPLY_SCHEMA))
    runs = answers.groupBy("run_id").agg(
        *aliased_columns(
            replies="sort_array(collect_list(struct(bundle_no, part_no, reply_text))).reply_text",
            prompt_chars="sum(prompt_chars)",
            n_requests="count(*)",
            attempts="max(attempts)",
            error="max(error)",
        )
    )
    return runs.select(
        *aliased_columns(
            reply_id="shiftrightunsigned(xxhash64(run_id, localtimestamp()), 1)"
        ),
        "run_id",
        *aliased_columns(replied_at="localtimestamp()"),
        lit(model.name if model else "none").alias("model_name"),
        merged("replies").alias("reply_text"),
        *("prompt_chars", "n_requests", "attempts", "error"),
    )


def merge_replies(replies: Sequence[str]) -> str:
    """One decision from those on the parts of a brief: the gravest one, with the actions and remarks of all."""
    if len(replies) == 1 or not all(replies):
        return min(replies)
    decisions = [_parse_decision(reply) for reply in replies]
    gravest = min(decisions, key=_risk_rank)
    feedback = [
        _get_typed_value(decision, "pipeline_feedback", dict) for decision in decisions
    ]
    merged = {
        **gravest,
        "immediate_actions": [
            item
            for decision in decisions
            for item in _get_typed_value(decision, "immediate_actions", list)
        ],
        **{
            f"{kind}_directives": _distinct_items(decisions, f"{kind}_directives")
            for kind in DIRECTIVE_FIELDS
        },
        "pipeline_feedback": {
            **_get_typed_value(gravest, "pipeline_feedback", dict),
            **{kind: _distinct_items(feedback, kind) for kind in FEEDBACK_KINDS},
        },
    }
    return json.dumps(merged)


def _build_prompts(
    opening: str, cases: list[str], closing: str | None, limit: int
) -> Iterator[str]:
    """Prompts that hold all the cases between them. A bundle is halved until it fits or is a single case."""
    prompt = (
        "\n".join(filter(None, [opening, *cases, closing])) + f"\n\n{DECISION_REQUEST}"
    )
    if len(prompt.encode()) <= limit or len(cases) < 2:
        yield prompt
    else:
        for half in (cases[: len(cases) // 2], cases[len(cases) // 2 :]):
            yield from _build_prompts(opening, half, closing, limit)


def _request_with_retries(
    model: ChatModel | None, prompt: str, limit: int, pause_seconds: float
) -> tuple[str, int, str | None]:
    """The reply, the attempts that it took, and the last error if all of them failed."""
    if model is None:
        return "", 0, "no model is configured"
    if len(prompt.encode()) > limit:
        return (
            "",
            0,
            f"a prompt of {len(prompt.encode())} bytes can't be split further; raise context_tokens",
        )
    for attempt in range(1, MAX_ATTEMPTS + 1):
        time.sleep(pause_seconds * (attempt - 1))
        try:
            reply = model.answer(SYSTEM_PROMPT, prompt)
            _parse_decision(reply)
            return reply, attempt, None
        except Exception as error:
            last_error = repr(error)
    return "", MAX_ATTEMPTS, last_error


def _parse_decision(reply: str) -> dict:
    """The JSON object that starts at a reply's first brace. Raises if there is none, or if it breaks off."""
    return json.JSONDecoder(parse_constant={}.__getitem__).raw_decode(
        reply, reply.index("{")
    )[0]


def _risk_rank(decision: dict) -> int:
    risk = _get_typed_value(decision, "risk_level", str).upper()
    return RISK_LEVELS.index(risk if risk in RISK_LEVELS else DEFAULT_RISK_LEVEL)


def _get_typed_value(holder: dict, key: str, kind: type):
    return holder[key] if isinstance(holder.get(key), kind) else kind()


def _distinct_items(holders: list[dict], key: str) -> list:
    return list(
        {
            json.dumps(item): item
            for holder in holders
            for item in _get_typed_value(holder, key, list)
        }.values()
    )
