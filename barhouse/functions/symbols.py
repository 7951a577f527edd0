"""Derive an instrument's key, market, currency and exchange from its symbol."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    translate,
    trim,
    upper,
    when,
    xxhash64,
)

from barhouse import markets
from barhouse.functions.values import first_matching_label, lookup

PAIR_PATTERN = r"^([A-Z]{3})?([A-Z]{3})=X\z"
# The printable ASCII characters (including space), and their full-width forms in the same order.
HALF_WIDTH = "".join(map(chr, range(0x20, 0x7F)))
FULL_WIDTH = "\N{IDEOGRAPHIC SPACE}" + "".join(map(chr, range(0xFF01, 0xFF5F)))


def to_stock_symbol(code: Column) -> Column:
    """Convert an exchange listing code to the provider's symbol."""
    return concat(code.cast("string"), lit(markets.STOCK_SUFFIX))


def normalize_symbol(symbol: Column) -> Column:
    """Convert a symbol's full-width characters to ASCII, then trim and uppercase it."""
    return upper(trim(translate(symbol, FULL_WIDTH, HALF_WIDTH)))


def segment_to_market(segment: Column) -> Column:
    """Map an exchange listing segment label to its market, or null if there is no exact match."""
    return lookup(
        segment, {market.segment: market.name for market in markets.STOCK_MARKETS}
    )


def instrument_key(symbol: Column) -> Column:
    """Compute a new instrument's key: the 32-bit base-31 hash of its symbol's signed UTF-8 bytes.

    This is Hive's string hash, so keys are compatible with warehouses loaded by Hive. Spark's
    built-in `hash` uses a different algorithm. Collisions are possible; the load jobs report them.
    """
    hex_bytes = regexp_extract_all(F.hex(symbol), lit(".."), 0)
    return aggregate(
        hex_bytes,
        lit(0).cast("bigint"),
        lambda acc, byte: _to_signed(
            acc * 31 + _to_signed(conv(byte, 16, 10).cast("bigint"), 8), 32
        ),
    )


def wide_instrument_key(symbol: Column) -> Column:
    """Compute a 64-bit key for universes of tens of thousands of symbols, where 32-bit keys collide."""
    return xxhash64(symbol)


def _to_signed(value: Column, bits: int) -> Column:
    half_range = 2 ** (bits - 1)
    return pmod(value + half_range, lit(2 * half_range)) - half_range


def type_precedence(instrument_type: Column) -> Column:
    """Rank an instrument type. The lowest rank takes precedence when a symbol has several types."""
    ranks = {name: rank for rank, name in enumerate(markets.INSTRUMENT_TYPES)}
    return lookup(instrument_type, ranks)


def classify_instrument(symbol: Column, instrument_type: Column) -> dict[str, Column]:
    """Infer a new instrument's market, currency and exchange from its symbol, where possible.

    Bars have no segment column, so every stock on the home exchange defaults to the prime market.
    """
    is_stock = instrument_type == "stock"
    is_forex = instrument_type == "forex"
    is_domestic = symbol.endswith(markets.STOCK_SUFFIX)
    quote_currency = first_matching_label(
        {
            code: symbol.endswith(code + markets.PAIR_SUFFIX)
            for code in markets.QUOTE_CURRENCIES
        }
    )
    venue = lookup(
        symbol, {index: list(venue) for index, venue in markets.INDEX_VENUES.items()}
    )
    return {
        "market": when(is_stock & is_domestic, markets.PRIME.name)
        .when(is_stock, "unknown")
        .otherwise(instrument_type),
        "currency": when(is_stock, markets.HOME_CURRENCY)
        .when(is_forex, quote_currency)
        .otherwise(venue[0]),
        "exchange": when(is_stock, markets.HOME_EXCHANGE)
        .when(is_forex, markets.FOREX_EXCHANGE)
        .otherwise(venue[1]),
    }


def parse_currency_pair(symbol: Column) -> dict[str, Column]:
    """Split a forex symbol into `base` and `quote` currencies. BBB=X is shorthand for USDBBB=X."""
    base = regexp_extract(symbol, PAIR_PATTERN, 1)
    return {
        "base": when(base == "", markets.DOLLAR).otherwise(base),
        "quote": regexp_extract(symbol, PAIR_PATTERN, 2),
    }
