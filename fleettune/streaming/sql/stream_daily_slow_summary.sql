{{statements/daily_slow_summary}}
