(sign($1) * sign($2) * ((2 * abs($1)::HUGEINT * (1 / $3)::HUGEINT + abs($2)) // nullif(2 * abs($2)::HUGEINT, 0)))
    ::DECIMAL(32, 0) * $3
