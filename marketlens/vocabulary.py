"""Source data constants shared across jobs."""

# Spanish month names in calendar order; an abbreviation is a name's first three letters.
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)

# Values of the product column that are cost series, not farm products.
DIESEL = "petroleo"
DOLLAR = "usd_clp"

# The two sales channels that the indicators compare.
STREET_MARKET = "Feria libre"
SUPERMARKET = "Supermercado"

# Placeholder displayed in tables for missing values.
MISSING = "—"

WEATHER = ("temperature", "humidity", "rainfall", "uv")
