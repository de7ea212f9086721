"""Jobs built from the operators: edition dimensions, schedule lines, hierarchy,
the finished schedule, extra codes, crawl health and the written datasets."""
