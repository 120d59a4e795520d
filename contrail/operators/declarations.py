"""Settling by declaration what the parts of a dataset can't settle among themselves.

No type holds both a number and its text, and nothing says that two names mean one column. The owner
can declare that. Each part is converted as it is read, and a value that would change is an error.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    NumericType,
    StringType,
)

from contrail.operators.widening import IncompatibleTypesError, column_named

_CONVERTIBLE_TYPES = NumericType | BooleanType | StringType


@dataclass(frozen=True)
class Declarations:
    """`renames` has the present name for each earlier one, and `types` the type of present names.

    Names ignore case, and types are written as in SQL. Numbers, booleans and text can be converted
    into each other. A column of another type has to have the declared one, or only nulls.
    """

    renames: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)

    def apply(self, tables: Sequence[DataFrame]) -> list[DataFrame]:
        """The tables as declared. Raises ValueError for a name that none of them has."""
        if not (self.renames or self.types):
            return list(tables)
        renames = _lowercase_keys(self.renames, tables)
        renamed = [_rename_columns(rows, renames) for rows in tables]
        types = _lowercase_keys(self.types, renamed)
        kinds = {name: DataType.fromDDL(text) for name, text in types.items()}
        return [_cast_columns(rows, kinds) for rows in renamed]


NO_OVERRIDES = Declarations()


def cast_lossless(
    value: Column, name: str, stored: DataType, wanted: DataType
) -> Column:
    """A value in another type. Reading one that it can't hold is an error that names the column.

    Text has to mean the same, however it is written. Other values have to convert back unchanged.
    """
    if stored.simpleString() == wanted.simpleString():
        return value
    if not (
        isinstance(stored, _CONVERTIBLE_TYPES)
        and isinstance(wanted, _CONVERTIBLE_TYPES)
    ):
        converted = lit(None).cast(wanted)
        is_kept = lit(False)
    else:
        converted = value.try_cast(wanted)
        if not isinstance(stored, StringType):
            is_kept = converted.try_cast(stored) == value
        elif isinstance(wanted, FractionalType):
            is_kept = _is_same_number(value, converted.cast("string"))
        else:
            is_kept = converted.isNotNull()
    problem = lit(f"{name} is declared as {wanted.simpleString()}, which can't hold ")
    refusal = raise_error(concat(problem, value.cast("string")))
    return when(value.isNull() | is_kept, converted).otherwise(refusal)


def _is_same_number(first: Column, second: Column) -> Column:
    """A double tells magnitudes apart, and a decimal the digits that a double doesn't have."""
    digits = "decimal(38, 18)"
    alike = first.try_cast("double") == second.try_cast("double")
    return alike & first.try_cast(digits).eqNullSafe(second.try_cast(digits))


def _lowercase_keys(
    declared: Mapping[str, str], tables: Sequence[DataFrame]
) -> dict[str, str]:
    stored = {name.lower() for rows in tables for name in rows.columns}
    if unknown := sorted(name for name in declared if name.lower() not in stored):
        raise ValueError(f"no part has a column {', '.join(unknown)}")
    return {name.lower(): value for name, value in declared.items()}


def _rename_columns(rows: DataFrame, renames: dict[str, str]) -> DataFrame:
    names = [renames.get(name.lower(), name) for name in rows.columns]
    lowered = [name.lower() for name in names]
    if doubled := [
        old for old, new in zip(rows.columns, lowered) if lowered.count(new) > 1
    ]:
        raise IncompatibleTypesError(f"one part has both {' and '.join(doubled)}")
    return rows.toDF(*names)


def _cast_columns(rows: DataFrame, kinds: dict[str, DataType]) -> DataFrame:
    def retyped(name: str, stored: DataType) -> Column:
        wanted = kinds.get(name.lower(), stored)
        return cast_lossless(column_named(name), name, stored, wanted).alias(name)

    return rows.select(
        *(retyped(column.name, column.dataType) for column in rows.schema)
    )
