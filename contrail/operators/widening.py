"""Union DataFrames with different schemas, widening types to preserve all columns and values."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    raise_error,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Decimal precision needed to represent every value of each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_FLOAT_TYPES = {FloatType(), DoubleType()}
_MAX_DECIMAL_PRECISION = 38

# Turns a value predicate into a row filter that tests a (possibly nested) field for any match.
FieldAccessor = Callable[[Callable[[Column], Column]], Column]
# A field in one input DataFrame, as (DataFrame, field type, accessor).
FieldSource = tuple[DataFrame, DataType, FieldAccessor]


class IncompatibleTypesError(ValueError):
    """Raised when a column's source types have no common type."""


def union_widened(
    dfs: Sequence[DataFrame], round_large_integers: bool = False
) -> DataFrame:
    """Union DataFrames under a merged schema, filling missing columns with nulls.

    Columns and fields are matched by name, regardless of input order. Each column is widened to
    the narrowest common type, including inside arrays, maps and structs. If there is no common
    type, inputs where the field is entirely null are ignored, because writers assign arbitrary
    types to such columns. If the remaining types still conflict, IncompatibleTypesError is raised.

    A double can't represent every bigint beyond 2**53. Evaluating a value that would lose
    precision raises an error, unless `round_large_integers` allows rounding to the nearest double.
    """
    schema = _resolve_common_type(
        [(df, df.schema, _row_accessor(df)) for df in dfs], ()
    )

    def align_schema(df: DataFrame) -> DataFrame:
        fields = _fields(column_named, df.schema, schema, round_large_integers)
        return df.select(*fields)

    return reduce(DataFrame.union, map(align_schema, dfs))


def resolve_column_types(dfs: Sequence[DataFrame]) -> dict[str, DataType | None]:
    """Return the type `union_widened` assigns to each column, or None where the types conflict."""

    def try_resolve_type(name: str, sources: list[FieldSource]) -> DataType | None:
        try:
            return _resolve_common_type(sources, (name,))
        except IncompatibleTypesError:
            return None

    columns = _collect_struct_fields([(df, df.schema, _row_accessor(df)) for df in dfs])
    return {name: try_resolve_type(name, sources) for name, sources in columns.items()}


def loses_precision(
    value: Column, source: DataType | None, target: DataType | None
) -> Column:
    """Return whether widening a value would round any bigint in it when cast to double."""

    def any_lossy(
        values: Column, source_item: DataType, target_item: DataType
    ) -> Column:
        return exists(
            values, lambda item: loses_precision(item, source_item, target_item)
        )

    type_classes = {type(source), type(target)}
    if (source, target) == (LongType(), DoubleType()):
        double = value.cast(target)
        return (double >= 2.0**63) | (double.try_cast(source) != value)
    if type_classes == {StructType}:
        dtypes = {field.name.lower(): field.dataType for field in target}
        checks = (
            loses_precision(value[f.name], f.dataType, dtypes.get(f.name.lower()))
            for f in source
        )
        return reduce(or_, checks, lit(False))
    if type_classes == {ArrayType}:
        return any_lossy(value, source.elementType, target.elementType)
    if type_classes == {MapType}:
        lossy_keys = any_lossy(map_keys(value), source.keyType, target.keyType)
        return lossy_keys | any_lossy(
            map_values(value), source.valueType, target.valueType
        )
    return lit(False)


def find_widest_type(dtypes: set[DataType]) -> DataType | None:
    """Return the narrowest type that all the given atomic types widen to, or None."""
    if len(dtypes) == 1:
        return next(iter(dtypes))
    if dtypes <= _INTEGER_DIGITS.keys():
        return max(dtypes, key=_INTEGER_DIGITS.get)
    if dtypes <= _INTEGER_DIGITS.keys() | _FLOAT_TYPES:
        return DoubleType()
    if all(
        dtype in _INTEGER_DIGITS or isinstance(dtype, DecimalType) for dtype in dtypes
    ):
        int_digits = max(
            _INTEGER_DIGITS.get(dtype) or dtype.precision - dtype.scale
            for dtype in dtypes
        )
        scale = max(dtype.scale for dtype in dtypes if dtype not in _INTEGER_DIGITS)
        return (
            DecimalType(int_digits + scale, scale)
            if int_digits + scale <= _MAX_DECIMAL_PRECISION
            else None
        )
    for narrow, wide in [
        (DateType(), TimestampNTZType()),
        (StringType(), BinaryType()),
    ]:
        if dtypes == {narrow, wide}:
            return wide
    return None


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _row_accessor(df: DataFrame) -> FieldAccessor:
    return lambda predicate: predicate(F.struct(*map(column_named, df.columns)))


def _resolve_common_type(sources: list[FieldSource], path: tuple[str, ...]) -> DataType:
    sources = [source for source in sources if source[1] != NullType()]
    if not sources:
        return NullType()
    if (common_type := _try_widen_types(sources, path)) is not None:
        return common_type
    # Spark reads Parquet's null type as int, so prefer any other type as more informative.
    fallback = min(
        sources, key=lambda source: (source[1] == IntegerType(), source[1].json())
    )
    sources = _filter_non_null_sources(sources) or [fallback]
    if (common_type := _try_widen_types(sources, path)) is None:
        names = " and ".join(sorted({dtype.simpleString() for _, dtype, _ in sources}))
        raise IncompatibleTypesError(
            f"{'.'.join(path)} holds values of the types {names}"
        )
    return common_type


def _try_widen_types(
    sources: list[FieldSource], path: tuple[str, ...]
) -> DataType | None:
    def resolve_nested(
        name: str, get_type: Callable, get_items: Callable[[Column], Column]
    ) -> DataType:
        def item_accessor(accessor: FieldAccessor) -> FieldAccessor:
            return lambda predicate: accessor(
                lambda value: exists(get_items(value), predicate)
            )

        nested = [
            (df, get_type(dtype), item_accessor(accessor))
            for df, dtype, accessor in sources
        ]
        return _resolve_common_type(nested, (*path, name))

    dtypes = {dtype for _, dtype, _ in sources}
    type_classes = set(map(type, dtypes))
    if type_classes == {StructType}:
        return _resolve_common_struct(sources, path)
    if type_classes == {ArrayType}:
        return ArrayType(
            resolve_nested(
                "element", lambda dtype: dtype.elementType, lambda items: items
            )
        )
    if type_classes == {MapType}:
        key_type = resolve_nested("key", lambda dtype: dtype.keyType, map_keys)
        return MapType(
            key_type, resolve_nested("value", lambda dtype: dtype.valueType, map_values)
        )
    return find_widest_type(dtypes)


def _resolve_common_struct(
    sources: list[FieldSource], path: tuple[str, ...]
) -> StructType:
    fields = _collect_struct_fields(sources).items()
    return StructType(
        [
            StructField(name, _resolve_common_type(nested, (*path, name)))
            for name, nested in fields
        ]
    )


def _collect_struct_fields(sources: list[FieldSource]) -> dict[str, list[FieldSource]]:
    """Group fields by name (case-insensitively, like Spark), in the largest struct's field order."""

    def field_accessor(accessor: FieldAccessor, name: str) -> FieldAccessor:
        return lambda predicate: accessor(lambda value: predicate(value[name]))

    canonical_names = {}
    sources_by_field = defaultdict(list)
    for df, struct, accessor in sorted(
        sources, key=lambda source: (-len(source[1]), source[1].json())
    ):
        if len({name.lower() for name in struct.names}) < len(struct):
            raise IncompatibleTypesError(
                f"names differ only in case: {', '.join(struct.names)}"
            )
        for field in struct:
            name = canonical_names.setdefault(field.name.lower(), field.name)
            sources_by_field[name].append(
                (df, field.dataType, field_accessor(accessor, field.name))
            )
    return sources_by_field


def _filter_non_null_sources(sources: list[FieldSource]) -> list[FieldSource]:
    """Return the sources with any non-null value. Runs one job that scans only that column."""
    samples = (
        df.where(accessor(lambda value: value.isNotNull())).select(lit(index)).limit(1)
        for index, (df, _, accessor) in enumerate(sources)
    )
    return [sources[index] for (index,) in reduce(DataFrame.union, samples).collect()]


def _fields(
    get_column: Callable[[str], Column],
    source: StructType,
    target: StructType,
    allow_rounding: bool,
) -> list[Column]:
    source_fields = {field.name.lower(): field for field in source}

    def cast_field(field: StructField) -> Column:
        if (match := source_fields.get(field.name.lower())) is None:
            return lit(None).cast(field.dataType)
        return _cast_widened(
            get_column(match.name), match.dataType, field.dataType, allow_rounding
        )

    return [cast_field(field).alias(field.name) for field in target]


def _cast_widened(
    value: Column, source: DataType, target: DataType, allow_rounding: bool
) -> Column:
    def cast_items(
        values: Column, source_item: DataType, target_item: DataType
    ) -> Column:
        return transform(
            values,
            lambda item: _cast_widened(item, source_item, target_item, allow_rounding),
        )

    type_classes = {type(source), type(target)}
    if source.simpleString() == target.simpleString():
        return value
    if type_classes == {StructType}:
        return when(
            value.isNotNull(),
            F.struct(*_fields(value.getField, source, target, allow_rounding)),
        )
    if type_classes == {ArrayType}:
        return cast_items(value, source.elementType, target.elementType)
    if type_classes == {MapType}:
        keys = cast_items(map_keys(value), source.keyType, target.keyType)
        return map_from_arrays(
            keys, cast_items(map_values(value), source.valueType, target.valueType)
        )
    if find_widest_type({source, target}) != target:
        # Type resolution ignored this source, so it must contain only nulls.
        return lit(None).cast(target)
    if (source, target) == (LongType(), DoubleType()) and not allow_rounding:
        message = concat(lit("a double can't hold the integer "), value.cast("string"))
        precision_guard = when(
            loses_precision(value, source, target), raise_error(message)
        )
        return precision_guard.otherwise(value.cast(target))
    return value.cast(target)
