"""Market reference data: data lake roots, bar intervals, default symbols and venues."""

from dataclasses import dataclass

# In order of precedence: a symbol listed under several types is assigned the first.
INSTRUMENT_TYPES = ("stock", "forex", "index")

INTERVAL_MINUTES = {"1m": 1, "5m": 5, "1h": 60, "1d": 1440}
MINUTE_BARS = "1m"
DAILY_BARS = "1d"


@dataclass(frozen=True)
class Market:
    """A group of instruments fetched together and stored under its own data lake root."""

    name: str
    instrument_type: str
    root: str
    raw_table: str
    default_interval: str
    segment: str | None = None

    def root_at(self, interval: str) -> str:
        """Return the lake-relative directory of this market's bars at the given interval."""
        return (
            self.root
            if validate_interval(interval) == MINUTE_BARS
            else f"{interval}/{self.root}"
        )


# `segment` is the label in the exchange's listing, which uses full-width parentheses.
PRIME = Market(
    "prime",
    "stock",
    "stock/price/jp_prime",
    "raw_stock_data",
    "1m",
    "プライム（内国株式）",
)
STANDARD = Market(
    "standard",
    "stock",
    "stock/price/jp_standard",
    "raw_standard_data",
    "1m",
    "スタンダード（内国株式）",
)
GROWTH = Market(
    "growth",
    "stock",
    "stock/price/jp_growth",
    "raw_growth_data",
    "1m",
    "グロース（内国株式）",
)
ETF = Market("etf", "stock", "stock/price/jp_etf", "raw_etf_data", "1m", "ETF・ETN")
FOREX = Market("forex", "forex", "forex/price/main", "raw_forex_data", "1h")
INDEX = Market("index", "index", "index/value/main", "raw_index_data", "1d")

STOCK_MARKETS = (PRIME, STANDARD, GROWTH, ETF)
WATCHED_MARKETS = (FOREX, INDEX)
MARKETS = (*STOCK_MARKETS, *WATCHED_MARKETS)
# The markets that the weekly run fetches as minute bars and loads into the warehouse.
WEEKLY_MARKETS = (PRIME, FOREX, INDEX)

# Legacy job configs use this spelling for the ETF segment.
MARKET_ALIASES = {"eft": "etf"}

STOCK_SUFFIX = ".T"
PAIR_SUFFIX = "=X"
HOME_EXCHANGE = "TSE"
HOME_CURRENCY = "JPY"
HOME_INDEX = "^N225"
FOREX_EXCHANGE = "FX"
DOLLAR = "USD"
USD_JPY_SYMBOL = "USDJPY=X"

# The home exchange's lunch break in minutes after midnight: 11:30 inclusive to 12:30 exclusive.
LUNCH_BREAK = (690, 750)

# Quote currencies that the instrument dimension recognises at the end of a pair's symbol.
QUOTE_CURRENCIES = ("USD", "JPY", "EUR", "GBP")

# Currency and exchange of the indices that the instrument dimension recognises.
INDEX_VENUES = {
    "^N225": ("JPY", "TSE"),
    "^TPX": ("JPY", "TSE"),
    "^GSPC": ("USD", "NYSE/NASDAQ"),
    "^DJI": ("USD", "NYSE/NASDAQ"),
    "^IXIC": ("USD", "NYSE/NASDAQ"),
}

# Currency pairs and world indices to fetch when there is no watchlist.
DEFAULT_SYMBOLS = {
    "forex": """
        EURUSD=X JPY=X GBPUSD=X AUDUSD=X NZDUSD=X EURJPY=X GBPJPY=X EURGBP=X EURCAD=X EURSEK=X
        EURCHF=X EURHUF=X CNY=X HKD=X SGD=X INR=X MXN=X PHP=X IDR=X THB=X MYR=X ZAR=X RUB=X
    """.split(),
    "index": """
        ^GSPC ^DJI ^IXIC ^NYA ^XAX ^BUK1000 ^RUT ^VIX ^FTSE ^GDAXI ^FCHI ^STOXX50E ^N100 ^BFX
        MOEX.ME ^HSI ^STI ^AXJO ^AORD ^BSESN ^JKSE ^KLSE ^NZ50 ^KS11 ^TWII ^GSPTSE ^BVSP ^MXX
        ^IPSA ^MERV ^TA125.TA ^CASE30 ^JNOU.JO DX-Y.NYB ^125904-USD-STRD ^XDB ^XDE 000001.SS
        ^N225 ^XDN ^XDA
    """.split(),
}


def market_named(name: str, markets: tuple[Market, ...] = MARKETS) -> Market:
    """Look up a market by name. Unknown names raise rather than fall back to another market."""
    by_name = {market.name: market for market in markets}
    try:
        return by_name[MARKET_ALIASES.get(name, name)]
    except KeyError:
        raise ValueError(
            f"unknown market {name!r}; choose from {', '.join(by_name)}"
        ) from None


def validate_interval(interval: str) -> str:
    """Return `interval` if it is a supported bar interval."""
    if interval not in INTERVAL_MINUTES:
        choices = ", ".join(INTERVAL_MINUTES)
        raise ValueError(f"unknown interval {interval!r}; choose from {choices}")
    return interval
