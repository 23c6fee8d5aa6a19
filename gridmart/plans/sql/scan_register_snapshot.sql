SELECT elexonBmUnit, nationalGridBmUnit, leadPartyName, leadPartyId, fuelType, bmUnitType,
       generationCapacity, demandCapacity, interconnectorId, ingested_at
FROM unit_register
