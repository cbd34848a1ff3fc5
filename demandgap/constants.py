"""Names and fixed values shared by the whole library."""

from __future__ import annotations

# The two scenarios compared: the plan and the demand requested against it.
PLAN = "PLAN"
REQUEST = "REQUEST"
SCENARIOS = (PLAN, REQUEST)

# Label written into every key column of a report's grand-total row.
TOTAL_LABEL = "TOTAL GERAL"

# Demand type of forecast lines, the only lines the product-level report compares.
FORECAST = "FC"

# Text shown for a null key once a report has been grouped.
NULL_KEY_TEXT = "0"

# Portuguese month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

# Cell texts a sheet reader treats as missing (the usual spreadsheet and pandas defaults).
MISSING_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Sheet header of each dimension column and the snake_case column name used in tables.
SITE = "site"
NEED = "product_need"
SERIES = "product_series"
BRAND = "product_brand"
MARKET = "product_market"
DEMAND_TYPE = "demand_type"
PRODUCT = "product"

HEADER_OF = {
    SITE: "SITE",
    NEED: "PRODUCT NEED",
    SERIES: "PRODUCT SERIES",
    BRAND: "PRODUCT BRAND",
    MARKET: "PRODUCT MARKET",
    DEMAND_TYPE: "DEMAND TYPE",
}
DIMENSIONS = (SITE, NEED, SERIES, BRAND, MARKET, DEMAND_TYPE)

# The four filterable dimensions, in the order a rejected line's reason is looked for.
FILTER_DIMENSIONS = (BRAND, MARKET, SITE, NEED)

# Key columns of each report, in output order.
NEED_KEYS = (SITE, NEED)
SERIES_KEYS = (SITE, NEED, SERIES, BRAND, MARKET)
PRODUCT_KEYS = (SITE, NEED, SERIES, BRAND, MARKET, DEMAND_TYPE, PRODUCT)

# Report (and output sheet) names.
SERIES_REPORT = "Step1_Comparativo_Serie"
NEED_REPORT = "Step1_Comparativo_Need"
REQUEST_REPORT = "Resumo_Request_Product_Need"
FORECAST_REPORT = "REQ x PLAN FC - Produto Mensal"
REPORTS = (SERIES_REPORT, NEED_REPORT, REQUEST_REPORT, FORECAST_REPORT)
