"""tickwise: market-tick analytics as composable Spark DataFrame and Structured Streaming jobs.

Price feeds arrive as landed message topics, ticker replies and a CSV ledger. The jobs decode them,
average prices over sliding event-time windows, clean the bars, derive rolling features and labels,
train one online logistic model per pair, and report signals, fee-adjusted profit and accuracy.

Sub-packages:
    functions  column expressions (number parsing, formatting, time conversion)
    sources    readers and writers (topic records, Parquet tables, CSV ledger)
    operators  DataFrame -> DataFrame transforms (bars, cleaning, features, learning, reports)
    streaming  Structured Streaming jobs (bar stream, ledger consumer, latest price)
    plans      end-to-end jobs over a folder of tables, one function per query
"""

__version__ = "0.1.0"
