WITH named_zones AS ${stg_zones}
FROM ${flagged_zones}
