"""Reports on demand, revenue, drivers and locations.

Reports take the raw feeds and apply the monthly job's rules themselves, so a report on
*rides* covers exactly the rows of the merged table.
"""
