"""DataFrame -> DataFrame operators: cleaning, series, reports, forecasters, features, model, spatial."""
