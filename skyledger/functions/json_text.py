"""Row images: whole rows as JSON objects, the form that the audit log stores."""

from skyledger.schema import Table


def row_json(table: Table, row: str | None = None) -> str:
    """The table's columns as one compact JSON object with nulls kept.

    The values come from the struct column `row`, where a null struct gives null, or else from the row itself.
    """
    members = []
    for field in table.fields:
        value = f"{row}.{field.name}" if row else field.name
        if field.type == "timestamp_ntz":
            value = f"replace(string({value}), ' ', 'T')"
        members.append(f"'{field.name}', {value}")
    text = (
        f"to_json(named_struct({', '.join(members)}), map('ignoreNullFields', 'false'))"
    )
    return f"if({row} IS NULL, NULL, {text})" if row else text


def parse_json_strict(text: str) -> str:
    """JSON text as a variant, or null unless the whole text is one JSON value. Of a repeated key, the last counts.

    The parser stops after the first value and ignores what follows. So the text is put into an array with its own
    hash behind it, which it cannot spell out itself. Variants refuse repeated keys, so an object that fails is
    read once more as a map.
    """
    seal = f"xxhash64({text})"
    sealed = f"""'[' || {text} || ',{{"seal":' || {seal} || '}}]'"""
    as_variant = f"""transform(array(try_parse_json({sealed})), pair ->
        if(try_variant_get(pair, '$[1].seal', 'bigint') = {seal}, variant_get(pair, '$[0]'), NULL))[0]"""
    strictly = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    last_members = """filter(map_entries(pair[0]), (member, i) ->
        NOT array_contains(slice(map_keys(pair[0]), i + 2, size(pair[0])), member.key))"""
    as_map = f"""transform(array(from_json({sealed}, 'array<map<string, variant>>', {strictly})), pair ->
        if(try_cast(get(pair, 1)['seal'] AS bigint) = {seal}, to_variant_object(map_from_entries({last_members})), NULL)
    )[0]"""
    return f"coalesce({as_variant}, {as_map})"


def image_id(parsed: str) -> str:
    """The integer `id` of a parsed object. Null means that the value is no row image."""
    member = f"variant_get({parsed}, '$.id')"
    return f"if(schema_of_variant({member}) = 'BIGINT', try_cast({member} AS bigint), NULL)"


def normalize_json(value: str) -> str:
    """Text that is equal for equal JSON values, whatever their escapes or digits. JSON null gives null."""
    as_decimal = f"CAST(try_cast({value} AS decimal(38,18)) AS variant)"
    return f"""to_json(CASE schema_of_variant({value})
        WHEN 'VOID' THEN NULL WHEN 'DOUBLE' THEN coalesce({as_decimal}, {value}) ELSE {value} END)"""
