"""geopanel: make yearly panel data comparable when geographic units change code.

Units (US counties by default) are renamed, merged and split over time.  The
package loads yearly extracts, cleans them, reports which codes are observed
in which years, builds a crosswalk from every (code, year) to a code that is
stable over the whole period, applies it to re-key and sum the measures, and
reverses it to produce classed map layers on member boundaries.

Every operator is a plain function from Spark DataFrames to a DataFrame, so
Catalyst plans the whole chain; nothing is collected to the driver.
"""

__all__ = ["preset", "session"]
