"""Column lineage for row scripts, inferred by static analysis."""

from __future__ import annotations

import ast
import warnings

FUNCTION_NAME = "transform"


def copied_columns(script: str | None) -> dict[str, str]:
    """Map output columns to the source columns they copy, based on the dict literals that ``transform`` returns.

    Recognizes ``record["c"]``, ``record.get("c")`` and ``record.c``, used directly or through a variable.
    If statements conflict, the most deeply nested one takes precedence, with ties going to the last.
    """
    function_node = _find_transform_function(script)
    variable_sources: dict[str, str] = {}
    entries: list[tuple[ast.expr | None, ast.expr]] = []
    for node in ast.walk(function_node) if function_node else ():
        match node:
            case ast.Return(ast.Dict(keys, values)):
                entries += zip(keys, values)
            case ast.Assign(targets, value) if (
                source := _get_referenced_column(value)
            ) is not None:
                variable_sources.update(
                    (target.id, source)
                    for target in targets
                    if isinstance(target, ast.Name)
                )
            case ast.AnnAssign(ast.Name(name), _, value) if (
                source := _get_referenced_column(value)
            ) is not None:
                variable_sources[name] = source

    lineage = (
        (
            key.value,
            (
                variable_sources.get(value.id)
                if isinstance(value, ast.Name)
                else _get_referenced_column(value)
            ),
        )
        for key, value in entries
        if isinstance(key, ast.Constant) and isinstance(key.value, str)
    )
    return {output: source for output, source in lineage if source is not None}


def _find_transform_function(script: str | None) -> ast.FunctionDef | None:
    try:
        with warnings.catch_warnings(action="ignore"):
            nodes = ast.walk(ast.parse(script or ""))
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        return None
    return next(
        (
            node
            for node in nodes
            if isinstance(node, ast.FunctionDef) and node.name == FUNCTION_NAME
        ),
        None,
    )


def _get_referenced_column(expression: ast.expr | None) -> str | None:
    match expression:
        case (
            ast.Subscript(ast.Name("record"), ast.Constant(str(name)))
            | ast.Call(
                ast.Attribute(ast.Name("record"), "get"), [ast.Constant(str(name)), *_]
            )
            | ast.Attribute(ast.Name("record"), name)
        ):
            return name
    return None
