{{statements/digest_rollup}}
