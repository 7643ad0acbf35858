"""Batch query entry points. Each takes ``(spark, data_dir)``, reads the
tables it needs from ``data_dir`` and returns a lazy DataFrame.

* ``activity``: nested code-hosting events (logins, types, repos, orgs).
* ``catalog``: music catalog prices, typed binding and predicates.
* ``pageviews``: hourly page-view log lines: parsing, orderings, rankings.
* ``people``: people JSON lines, lenient reads, filters, quarantine.
* ``attendance``: set algebra between users and within cohorts.
* ``text_search``: line counts and word search over text lines.
* ``messages``: message-log positions and the offset store.
* ``votes``: strict vote parsing, party lookup, the keyed voters table.
"""
