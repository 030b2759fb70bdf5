"""DataFrame-in, DataFrame-out operators over donations, series and campaigns."""
