{{latest_prices}}
