"""Format conversations with tool calls as canonical JSON, in built-in functions alone.

An assistant's text may hold calls, and a tool's text a result:

    <tool_call>{"id": "b", "name": "f", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": ...}</tool_result>

Calls and results are hash-joined by conversation and id. A message's calls are put in topological
order of their dependencies, and each result moves up to follow its call's message, in that order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    format_string,
    inline,
    lit,
    parse_json,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from wardline.functions.joins import lookup_join, salted_join
from wardline.functions.numbering import number_rows
from wardline.llm.documents import text_or_empty
from wardline.llm.expressions import let, sorted_set
from wardline.llm.json_schemas import has_type, schema_violations
from wardline.storage.scratch import materialize

ROLES = ("system", "user", "assistant", "tool")
MAX_MESSAGES = 1000

_TOOL_CALL_PATTERN = "(?s)<tool_call>(.*?)(?:</tool_call>|\\z)"
_TOOL_RESULT_PATTERN = "(?s)\\A\\s*<tool_result>(.*)</tool_result>\\s*\\z"
_MAX_POSITION = 2**63 - 1
_MESSAGE_KEY = ["conversation", "turn", "message"]
_CALL_JOIN_KEY = ["conversation", "id"]


def format_conversations(
    turns: DataFrame, tools: Mapping[str, Mapping], max_messages: int = MAX_MESSAGES
) -> DataFrame:
    """Turn rows of `conv_id`, `turn`, `role` and `text` into one row per conversation.

    `tools` gives the JSON Schema of each tool's arguments. A row has `conv_id`, `part`, the counts
    `n_messages` and `n_calls`, its sorted `problems`, and `json`: an object with the `messages`,
    its keys sorted at every depth and without white space. A conversation of over `max_messages`
    continues in further parts, counted from 0, so that no task ever holds a huge one.

    Nothing faulty is dropped. It is named in `problems`: `unknown_role`, `malformed_call`,
    `unknown_tool`, `invalid_arguments` with the rule broken, `duplicate_call`, `unanswered_call`,
    `unmet_dependency`, `dependency_cycle`, `malformed_result`, `orphan_result`, `duplicate_result`.
    A result belongs to the first call with its id; one without a call keeps its turn. A dependency
    must be in the same message or an earlier one. Calls in a cycle come last, as written.

    A null text is empty, a null turn comes last, and rows without an id form one conversation. A
    hash orders messages that share a turn, and repeated rows count once. Long texts are kept whole,
    other columns are ignored, and no rows give no rows.
    """
    role = col("role").cast("string")
    text = text_or_empty()
    messages = turns.select(
        # As a struct, even a null id is a key that joins.
        struct(col("conv_id")).alias("conversation"),
        coalesce(col("turn").cast("bigint"), lit(_MAX_POSITION)).alias("turn"),
        xxhash64(role, role.isNull(), text).alias("message"),
        role.alias("role"),
        text.alias("text"),
    )
    calling = col("role").eqNullSafe("assistant") & col("text").contains("<tool_call>")
    answering = col("role").eqNullSafe("tool")
    exchanges = materialize(
        _format_tool_call_messages(messages.where(calling), tools).unionByName(
            _format_tool_result_messages(messages.where(answering))
        )
    )
    plain = _format_plain_messages(messages.where(~calling & ~answering))
    linked = materialize(_link_results_to_calls(exchanges)[plain.columns])
    return _serialise_conversations(plain.unionByName(linked), max_messages)


def _collect_validation_errors(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(holds, name) for name, holds in conditions.items()))
    )


def _to_canonical_json(**members: Column | str) -> Column:
    """A JSON object with its keys sorted and null members left out. Variants sort their own."""
    return to_json(_build_sorted_struct(**members), {"ignoreNullFields": "true"})


def _build_sorted_struct(**members: Column | str) -> Column:
    def named(name: str, value: Column | str) -> Column:
        return (col(value) if isinstance(value, str) else value).alias(name)

    return struct(*(named(name, members[name]) for name in sorted(members)))


def _build_sort_key(step: Column | int) -> Column:
    """Where a message stands at step 0, and the result of its n-th call at step n."""
    return struct("turn", "message", lit(step).alias("step"))


def _get_string_field(value: Column, name: str) -> Column:
    member = try_variant_get(value, f"$.{name}", "variant")
    return when(has_type(member, "string"), member.cast("string"))


def _format_plain_messages(messages: DataFrame) -> DataFrame:
    known = coalesce(col("role").isin(*ROLES), lit(False))
    return messages.select(
        *_MESSAGE_KEY,
        _build_sort_key(0).alias("place"),
        _to_canonical_json(role="role", content="text").alias("json"),
        lit(0).alias("n_calls"),
        _collect_validation_errors(unknown_role=~known).alias("problems"),
    )


def _build_call_reference(kind: str, call_id: Column, step: Column | int = 0) -> Column:
    return struct(lit(kind).alias("kind"), call_id.alias("id"), lit(step).alias("step"))


def _format_tool_result_messages(messages: DataFrame) -> DataFrame:
    parsed = messages.withColumn(
        "result", try_parse_json(regexp_extract("text", _TOOL_RESULT_PATTERN, 1))
    )
    call_id = _get_string_field(col("result"), "id")
    content = try_variant_get("result", "$.content", "variant")
    return parsed.select(
        *_MESSAGE_KEY,
        when(call_id.isNull(), _to_canonical_json(role="role", content="text"))
        .otherwise(
            _to_canonical_json(role="role", content=content, tool_call_id=call_id)
        )
        .alias("json"),
        lit(0).alias("n_calls"),
        _collect_validation_errors(malformed_result=call_id.isNull()).alias("problems"),
        array(_build_call_reference("result", call_id)).alias("mentions"),
    )


def _format_tool_call_messages(
    messages: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    written = transform(
        regexp_extract_all("text", lit(_TOOL_CALL_PATTERN), 1),
        lambda raw: let(
            try_parse_json(raw), lambda value: _parse_call(raw, value, tools)
        ),
    )
    # As a generator, the parsing runs once per row however often its result is used.
    parsed = messages.withColumn(
        "calls", explode(array(let(written, _sort_topologically)))
    )
    calls = col("calls")
    made = transform(
        calls, lambda call, at: _build_call_reference("call", call["id"], at + 1)
    )
    needed = transform(
        array_except(flatten(calls["depends_on"]), calls["id"]),
        lambda call_id: _build_call_reference("dependency", call_id),
    )
    content = btrim(regexp_replace("text", _TOOL_CALL_PATTERN, ""), lit(" \t\r\n"))
    return parsed.select(
        *_MESSAGE_KEY,
        _to_canonical_json(
            role="role", content=content, tool_calls=calls["members"]
        ).alias("json"),
        size(calls).alias("n_calls"),
        flatten(calls["problems"]).alias("problems"),
        concat(made, needed).alias("mentions"),
    )


def _parse_call(raw: Column, value: Column, tools: Mapping[str, Mapping]) -> Column:
    call_id = _get_string_field(value, "id")
    name = _get_string_field(value, "name")
    listed = try_variant_get(value, "$.depends_on", "variant")
    depends_on = sorted_set(try_variant_get(listed, "$", "array<string>"))
    malformed = (
        call_id.isNull() | name.isNull() | (listed.isNotNull() & depends_on.isNull())
    )
    given = try_variant_get(value, "$.arguments", "variant")
    # Some interfaces pass the arguments as a string of JSON.
    unquoted = when(has_type(given, "string"), try_parse_json(given.cast("string")))

    def describe(arguments: Column) -> Column:
        checks = (
            when(name == tool, schema_violations(arguments, tools[tool], tool))
            for tool in tools
        )
        broken = coalesce(*checks, array().cast("array<string>"))
        problems = concat(
            _collect_validation_errors(
                malformed_call=malformed,
                unknown_tool=~malformed & ~name.isin(list(tools)),
            ),
            transform(broken, lambda rule: concat(lit("invalid_arguments "), rule)),
        )
        members = _build_sorted_struct(
            id=call_id,
            name=name,
            arguments=when(~malformed, arguments),
            depends_on=when(size(depends_on) > 0, depends_on),
            raw=when(malformed, raw),
        )
        return _build_sorted_struct(
            id=call_id,
            depends_on=coalesce(depends_on, array()),
            members=members,
            problems=problems,
        )

    return let(coalesce(unquoted, given, parse_json(lit("{}"))), describe)


def _sort_topologically(calls: Column) -> Column:
    """Kahn's algorithm: each pass takes, as written, all the calls that wait for no other."""
    places = sequence(lit(0), size(calls) - 1)

    def take_ready(state: Column, _: Column) -> Column:
        def ready(pending: Column) -> Column:
            return F.filter(
                state["waiting"],
                lambda at: ~arrays_overlap(calls[at]["depends_on"], pending),
            )

        def advance(taken: Column) -> Column:
            return _build_sorted_struct(
                done=concat(state["done"], taken),
                stuck=size(taken) == 0,
                waiting=array_except(state["waiting"], taken),
            )

        pending = array_compact(transform(state["waiting"], lambda at: calls[at]["id"]))
        return when(state["stuck"], state).otherwise(let(let(pending, ready), advance))

    def finish(state: Column) -> Column:
        def in_cycle(at: Column) -> Column:
            problems = array_append(calls[at]["problems"], "dependency_cycle")
            return calls[at].withField("problems", problems)

        done = transform(state["done"], lambda at: calls[at])
        return concat(done, transform(state["waiting"], in_cycle))

    start = _build_sorted_struct(
        done=array().cast("array<int>"), stuck=lit(False), waiting=places
    )
    return aggregate(places, start, take_ready, finish)


def _link_results_to_calls(exchanges: DataFrame) -> DataFrame:
    """Give results their calls' places, and add the problems that only a join can show."""
    mentions = exchanges.select(*_MESSAGE_KEY, inline("mentions")).where(
        "id IS NOT NULL"
    )
    call, result, dependency = (
        col("kind") == kind for kind in ("call", "result", "dependency")
    )
    calls, results = (
        when(kind, _build_sort_key(col("step"))) for kind in (call, result)
    )
    # One row per id, so that an id which is used a million times joins to no more than that.
    directory = mentions.groupBy(_CALL_JOIN_KEY).agg(
        F.min(calls).alias("called_at"),
        F.max(calls).alias("last_called_at"),
        F.min(results).alias("answered_at"),
        F.max(results).alias("last_answered_at"),
    )
    uncalled = col("called_at").isNull()
    problems = _collect_validation_errors(
        duplicate_call=call & (col("called_at") != col("last_called_at")),
        unanswered_call=call & col("answered_at").isNull(),
        unmet_dependency=dependency
        & (uncalled | (col("called_at") > _build_sort_key(0))),
        orphan_result=result & uncalled,
        duplicate_result=result & (col("answered_at") != col("last_answered_at")),
    )
    links = (
        salted_join(mentions, directory.hint("shuffle_hash"), _CALL_JOIN_KEY)
        .groupBy(_MESSAGE_KEY)
        .agg(
            F.min(when(result, col("called_at"))).alias("follows"),
            flatten(collect_set(problems)).alias("link_problems"),
        )
    )
    return salted_join(exchanges, links, _MESSAGE_KEY, "left").withColumns(
        {
            "place": coalesce("follows", _build_sort_key(0)),
            "problems": concat("problems", coalesce("link_problems", array())),
        }
    )


def _serialise_conversations(messages: DataFrame, max_messages: int) -> DataFrame:
    order = ["place", "turn", "message", "json"]
    item = struct(*order, "n_calls", "problems")
    grouped = (
        _assign_parts(messages, order, max_messages)
        .groupBy("conversation", "part")
        .agg(sort_array(collect_set(item)).alias("items"))
    )
    items = col("items")
    return grouped.select(
        "conversation.conv_id",
        "part",
        size(items).alias("n_messages"),
        aggregate(items["n_calls"], lit(0), lambda total, n: total + n).alias(
            "n_calls"
        ),
        sorted_set(flatten(items["problems"])).alias("problems"),
        format_string('{"messages":[%s]}', array_join(items["json"], ",")).alias(
            "json"
        ),
    )


def _assign_parts(
    messages: DataFrame, order: list[str], max_messages: int
) -> DataFrame:
    """Add each message's `part`. Only long conversations are numbered, by a sort across tasks."""
    sizes = messages.groupBy("conversation").count()
    long = materialize(sizes.where(col("count") > max_messages).select("conversation"))
    whole = lit(0).cast("bigint")
    if long.isEmpty():
        return messages.withColumn("part", whole)
    in_long = lookup_join(messages, long, "conversation", "left_semi").distinct()
    numbered = number_rows(in_long, ["conversation", *order], "number")
    firsts = numbered.groupBy("conversation").agg(F.min("number").alias("first"))
    divided = lookup_join(
        numbered, firsts, "conversation", no_larger_than=long
    ).withColumn("part", floor((col("number") - col("first")) / max_messages))
    short = lookup_join(messages, long, "conversation", "left_anti").withColumn(
        "part", whole
    )
    return short.unionByName(divided[short.columns])
