CASE WHEN $1 < 10240 THEN $1 || ' bytes'
     WHEN $1 // 512 < 20479 THEN ($1 // 512 + 1) // 2 || ' kB'
     WHEN $1 // 524288 < 20479 THEN ($1 // 524288 + 1) // 2 || ' MB'
     WHEN $1 // 536870912 < 20479 THEN ($1 // 536870912 + 1) // 2 || ' GB'
     WHEN $1 // 549755813888 < 20479 THEN ($1 // 549755813888 + 1) // 2 || ' TB'
     ELSE ($1 // 562949953421312 + 1) // 2 || ' PB' END
