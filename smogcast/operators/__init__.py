"""DataFrame operators: AQI, daily aggregation, features, statistics, augmentation, serving."""
