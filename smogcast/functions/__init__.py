"""Column expressions: AQI conversion, calendar fields, feature maps."""
