"""schedkit: build hierarchical customs-tariff schedule tables from a crawl store with Spark.

The package turns stored web pages (one row per page fetch) into link tables,
expanded HTML table grids, section and chapter dimensions and finally typed,
versioned schedule datasets. Every step is a DataFrame transformation; Python
runs only inside Arrow-batched tasks where HTML has to be tokenised or a row
span grid has to be laid out.
"""

__version__ = "0.1.0"
