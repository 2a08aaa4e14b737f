"""Transform a shop's raw purchase lines into one model-ready row per customer."""

LABEL_COLUMN = "revenue_2018_2019"
