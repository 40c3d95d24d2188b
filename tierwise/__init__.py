"""tierwise: lead-cost tiers, break-even and money-multiple analytics on Spark.

The package turns a lender's operational tables (leads, lead sales, responses,
loans, instalment schedules, payments) into a lead fact, groups leads into
acquisition-cost tiers, and computes monthly conversion, default, margin,
return and break-even figures, volume and funding targets for a target money
multiple (MOIC), seasonal decompositions and ridge models of margin drivers.

Every step is a ``DataFrame -> DataFrame`` function, so Catalyst plans the
whole job; Python runs only inside grouped Pandas UDFs that fit one short
series per group.
"""

__version__ = "0.1.0"
